"""The daily job for new files alone: every layer is brought up to date instead of rebuilt.

Bronze, the decided records and silver only grow, so each run appends its own part. The marts
follow from exact sums, to which the new sales are added. All of a run's parts become current in
one step; a run that fails leaves every layer as it was and can be repeated with the same files.

A record's first file decides it. Files are expected in the order of their names, run by run:
then the layers hold what one daily run over all files writes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast import schemas
from rxcast.operators import cleaning, forecast, marts
from rxcast.plans.jobs import FORECAST_KEY
from rxcast.plans.mart_refresh import SUMMED, SUMS, added, current_part, mart_rows, mart_sums, restated
from rxcast.sources import csv_files, feed_csv, versions
from rxcast.sources.layers import read_layer, write_layer

TEAM_SUMS = T.StructType([f for f in schemas.TEAM_MART_SCHEMA.fields if f.name in marts.TEAM_KEYS] + SUMMED)
FILES = T.StructType([T.StructField("file_name", T.StringType())])
RECORDS = T.StructType([T.StructField("record_id", T.StringType())])


def read_appended(spark: SparkSession, base: str, layer: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """A growing layer (``bronze``, ``silver``, ``files`` or ``records``): the parts of all complete runs."""
    done = [folder.rpartition("/")[2] for folder in versions.complete(spark, base)]
    if not done:
        return spark.createDataFrame([], schema)
    rows = read_layer(spark, f"{base}/{layer}", schema, partition_by, keep=["run"])
    return rows.where(F.col("run").isin(done)).drop("run")


def read_layers(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Bronze, silver and both marts as of the last complete run."""
    return {
        "bronze": read_appended(spark, base, "bronze", schemas.BRONZE_SCHEMA, schemas.BRONZE_PARTITIONS),
        "silver": read_appended(spark, base, "silver", schemas.SILVER_FROM_BRONZE_SCHEMA, schemas.SILVER_PARTITIONS),
        "product_monthly": current_part(spark, base, "product_monthly", schemas.PRODUCT_MART_SCHEMA),
        "team_monthly": current_part(spark, base, "team_monthly", schemas.TEAM_MART_SCHEMA),
    }


def add_files(spark: SparkSession, lines: DataFrame, base: str, as_of: _dt.date, at: _dt.datetime) -> None:
    """Take the files of ``lines`` that no earlier run took through bronze and silver into the marts."""
    taken, known = read_appended(spark, base, "files", FILES), read_appended(spark, base, "records", RECORDS)
    mart = current_part(spark, base, "product_monthly", schemas.PRODUCT_MART_SCHEMA)
    product, team = current_part(spark, base, "product_sums", SUMS), current_part(spark, base, "team_sums", TEAM_SUMS)

    def write(folder: str) -> None:
        part = lambda layer: f"{base}/{layer}/run={folder.rpartition('/')[2]}"

        def stored(df: DataFrame, path: str) -> DataFrame:
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        names = stored(lines.select("file_name").distinct().join(taken, "file_name", "left_anti"), part("files"))
        new = lines.join(names, "file_name", "left_semi")
        write_layer(feed_csv.bad_lines(new), part("feed_bad_lines"))
        write_layer(feed_csv.bronze_rows(new, at), part("bronze"), schemas.BRONZE_PARTITIONS)
        bronze = read_layer(spark, part("bronze"), schemas.BRONZE_SCHEMA, schemas.BRONZE_PARTITIONS, keep=["_line_no"])
        first = cleaning.dedupe(cleaning.prepare(bronze), order_by=["source_file", "_line_no"]).drop("_line_no")
        first = stored(first.join(known, "record_id", "left_anti"), part("records"))

        # Sales dated after the day of their run wait until that day has come.
        first = first.unionByName(current_part(spark, base, "waiting", first.schema))
        first.where(F.col("sale_date") > F.lit(as_of)).write.parquet(f"{folder}/waiting")
        silver = cleaning.finish(cleaning.keep_valid_values(first, as_of), at)
        write_layer(silver.select(*schemas.SILVER_FROM_BRONZE_SCHEMA.fieldNames()), part("silver"), schemas.SILVER_PARTITIONS)
        silver = read_layer(spark, part("silver"), schemas.SILVER_FROM_BRONZE_SCHEMA, schemas.SILVER_PARTITIONS)

        sold = stored(mart_sums(silver), f"{folder}/new_product_sums")
        sums = stored(added(product, sold), f"{folder}/product_sums")
        restated(mart, sums, sold).write.parquet(f"{folder}/product_monthly")
        sums = stored(added(team, mart_sums(silver, marts.TEAM_KEYS), marts.TEAM_KEYS), f"{folder}/team_sums")
        mart_rows(sums, marts.TEAM_KEYS).write.parquet(f"{folder}/team_monthly")

    versions.replace(spark, base, write)


def rows_changed(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> int:
    """How many rows of ``before`` have another value in ``after``."""
    values = F.struct(*[c for c in before.columns if c not in keys])
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    both = before.select(*keys, values.alias("was")).alias("old").join(after.select(*keys, values.alias("now")).alias("new"), same_key)
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).count()


def catch_up_run(spark: SparkSession, lines: DataFrame, base: str, publish_uri: str | None = None,
                 as_of: _dt.date | None = None, at: _dt.datetime | None = None, key: str = FORECAST_KEY) -> DataFrame:
    """Bring all layers under ``base`` up to date with the files of ``lines``, and publish the forecast.

    Files that an earlier run took are left out; the first run builds the layers. Returns per
    stage ``rows_before``, ``rows_added``, ``rows_changed`` and ``rows_after``. Every run forecasts
    anew, so the forecast has neither added nor changed rows.
    """
    at = at or _dt.datetime.now(_dt.timezone.utc)
    base, as_of = base.rstrip("/"), as_of or at.date()
    publish_uri = publish_uri or f"{base}/published"
    forecast_rows = lambda: csv_files.read_published(spark, publish_uri, key, schemas.FORECAST_SCHEMA).count()
    before = read_layers(spark, base)
    counts = {stage: df.count() for stage, df in before.items()} | {"forecast": forecast_rows()}
    add_files(spark, lines, base, as_of, at)
    after = read_layers(spark, base)
    series = forecast.monthly_series(after["product_monthly"])
    csv_files.publish(forecast.additive_forecast(series), publish_uri, key)

    # Bronze and silver only grow.
    changed = {"bronze": 0, "silver": 0} | {
        stage: rows_changed(before[stage], after[stage], keys)
        for stage, keys in (("product_monthly", marts.PRODUCT_KEYS), ("team_monthly", marts.TEAM_KEYS))}
    found = []
    for stage, df in after.items():
        now = df.count()
        found.append((stage, counts[stage], now - counts[stage], changed[stage], now))
    found.append(("forecast", counts["forecast"], None, None, forecast_rows()))
    return spark.createDataFrame(found, "stage string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint")
