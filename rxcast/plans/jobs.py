"""Composite jobs that read and write layers: bronze, silver, gold, forecast, daily run.

Each stage replaces its layer in full and the next stage reads that layer back with its
declared schema. A failed stage leaves every layer, its own included, in its last complete
version, and a rerun replaces layers instead of appending copies. Row counts and unit sums are
taken with ``Observation`` during the writes, so no stage runs twice.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.operators import cleaning, forecast, marts, synthetic
from rxcast.sources import csv_files, feed_csv
from rxcast.sources.layers import read_current, read_layer, replace_layer

FORECAST_KEY = "forecasts/sales_forecast.csv"
#: Where a run saves its forecast under its own base folder.
FORECAST_FILE = "output/sales_forecast"
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerPaths:
    """Where one deployment keeps its layers."""

    base: str

    @property
    def bronze(self) -> str:
        return f"{self.base}/bronze/sales"

    @property
    def silver(self) -> str:
        return f"{self.base}/silver/sales"

    @property
    def product_monthly(self) -> str:
        return f"{self.base}/gold/product_monthly"

    @property
    def team_monthly(self) -> str:
        return f"{self.base}/gold/team_monthly"

    @property
    def bad_lines(self) -> str:
        return f"{self.base}/quarantine/feed_bad_lines"

    @property
    def silver_rejects(self) -> str:
        return f"{self.base}/quarantine/silver_rejects"


@dataclass(frozen=True)
class Written:
    """What a stage wrote: its rows and, where they have units, the sum of those."""

    rows: int
    units: int | None = None


def write_measured(df: DataFrame, name: str, write: Callable[[DataFrame], object]) -> Written:
    """Let ``write`` store ``df``, and measure its rows and units on the way."""
    units = next((c for c in ("units_sold", "total_units") if c in df.columns), None)
    measures = [F.count(F.lit(1)).alias("rows")] + ([F.sum(units).cast("long").alias("units")] if units else [])
    seen = Observation(name)
    write(df.observe(seen, *measures))
    return Written(int(seen.get["rows"]), seen.get.get("units"))


def write_stage(df: DataFrame, path: str, partition_by: list[str], name: str) -> Written:
    """Replace a layer by ``df`` and measure what was written."""
    return write_measured(df, name, lambda rows: replace_layer(rows, path, partition_by))


def bronze_stage(lines: DataFrame, paths: LayerPaths, at: _dt.datetime) -> Written:
    """Write bronze, and quarantine the malformed lines so senders can fix and resend them."""
    bad = write_stage(feed_csv.bad_lines(lines), paths.bad_lines, [], "feed_bad_lines")
    log.info("bronze: %d malformed lines quarantined", bad.rows)
    return write_stage(feed_csv.bronze_rows(lines, at), paths.bronze, schemas.BRONZE_PARTITIONS, "bronze")


def read_bronze(spark: SparkSession, path: str, with_line_no: bool = False) -> DataFrame:
    """A bronze table written in place, such as the one that incremental ingest appends to."""
    keep = ["_line_no"] if with_line_no else []
    return read_layer(spark, path, schemas.BRONZE_SCHEMA, schemas.BRONZE_PARTITIONS, keep=keep)


def silver_stage(spark: SparkSession, paths: LayerPaths, as_of, at: _dt.datetime) -> Written:
    """Clean bronze into silver; logs the row counts before and after cleaning."""
    before = Observation("silver_input")
    bronze = read_current(spark, paths.bronze, schemas.BRONZE_SCHEMA, schemas.BRONZE_PARTITIONS, keep=["_line_no"])
    order = ["source_file", "_line_no"]
    silver = cleaning.silver_clean(bronze.observe(before, F.count(F.lit(1)).alias("rows")), as_of=as_of, at=at, order_by=order)
    after = write_stage(silver.drop("_line_no"), paths.silver, schemas.SILVER_PARTITIONS, "silver")
    rejects = cleaning.silver_rejects(bronze, as_of=as_of, order_by=order)
    rejected = write_stage(rejects.drop("_line_no"), paths.silver_rejects, [], "silver_rejects")
    log.info("silver: %d rows before cleaning, %d after, %d quarantined", int(before.get["rows"]), after.rows, rejected.rows)
    return after


def gold_stage(spark: SparkSession, paths: LayerPaths) -> tuple[Written, Written]:
    silver = read_current(spark, paths.silver, schemas.SILVER_FROM_BRONZE_SCHEMA, schemas.SILVER_PARTITIONS)
    product = write_stage(marts.product_monthly_mart(silver), paths.product_monthly, schemas.MART_PARTITIONS, "product_monthly")
    team = write_stage(marts.team_monthly_mart(silver), paths.team_monthly, schemas.MART_PARTITIONS, "team_monthly")
    return product, team


def forecast_stage(spark: SparkSession, paths: LayerPaths, publish_uri: str, key: str) -> Written:
    """Forecast every product from the written mart, save the forecast and publish it."""
    mart = read_current(spark, paths.product_monthly, schemas.PRODUCT_MART_SCHEMA, schemas.MART_PARTITIONS)
    rows = forecast.additive_forecast(forecast.monthly_series(mart))
    saved = []
    found = write_measured(rows, "forecast", lambda df: saved.append(csv_files.publish(df, paths.base, FORECAST_FILE)))
    csv_files.publish(csv_files.read_csv(spark, saved[0], schemas.FORECAST_SCHEMA), publish_uri, key)
    return found


def run_stages(spark: SparkSession, lines: DataFrame, base: str, publish_uri: str | None = None,
               as_of: str | _dt.date | None = None, at: _dt.datetime | None = None,
               key: str = FORECAST_KEY) -> dict[str, Written]:
    """Run ingest, cleaning, both marts, the forecast and publishing once; what each stage wrote.

    One run time ``at`` stamps every layer.
    """
    at = at or _dt.datetime.now(_dt.timezone.utc)
    paths = LayerPaths(base.rstrip("/"))
    done = {"bronze": bronze_stage(lines, paths, at)}
    done["silver"] = silver_stage(spark, paths, as_of, at)
    done["product_monthly"], done["team_monthly"] = gold_stage(spark, paths)
    done["forecast"] = forecast_stage(spark, paths, publish_uri or f"{paths.base}/published", key)
    return done


def daily_run(spark: SparkSession, lines: DataFrame, base: str, **options) -> DataFrame:
    """The daily job over delivered ``lines``: ``(stage, row_count)`` of every stage.

    ``options`` are those of :func:`run_stages`.
    """
    done = run_stages(spark, lines, base, **options)
    return spark.createDataFrame([(stage, w.rows) for stage, w in done.items()], "stage string, row_count bigint")


def generated_run(spark: SparkSession, catalog: DataFrame, domain_values: DataFrame, base: str,
                  n: int = 10_000, seed: int = 42, **options) -> DataFrame:
    """The daily job over ``n`` generated sales: a load test of the whole system.

    The sales are saved as headered CSV under ``base`` and read back as a delivery is. Returns
    ``(stage, row_count, total_units)``, from the generated rows to the forecast. Generated rows
    are all valid, so the units are equal in every stage that has any.
    """
    made, saved = synthetic.generate_sales(spark, catalog, domain_values, n=n, seed=seed), []
    done = {"generated": write_measured(made, "generated", lambda df: saved.append(csv_files.publish(df, base, "raw/sales.csv")))}
    done |= run_stages(spark, feed_csv.read_feed_files(spark, saved[0]), base, **options)
    return spark.createDataFrame([(stage, w.rows, w.units) for stage, w in done.items()],
                                 "stage string, row_count bigint, total_units bigint")


def run_with_retries(job: Callable[[], DataFrame], attempts: int = 3, wait_seconds: float = 300.0) -> DataFrame:
    """Run ``job``, retrying a failed run (default: twice more, five minutes apart)."""
    for attempt in range(1, attempts + 1):
        try:
            return job()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(wait_seconds)
    raise AssertionError("unreachable")
