"""The product mart, kept up to date from new deliveries alone.

A record's first valid delivery decides it, so a later delivery can only add records. Beside the
mart, exact sums per mart row and the decided records are kept. A refresh cleans the new
deliveries, drops records that are decided already, and adds what is left to the sums. Months are
then ranked, and series compared with their previous period, only where new sales touched them.
Of old sales, only the ids are read again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast import schemas
from rxcast.functions import exact_money
from rxcast.functions.columns import quotient_half_up
from rxcast.operators import cleaning, marts
from rxcast.sources import versions

KEYS = marts.PRODUCT_KEYS
MONTH, SERIES = ["sale_year", "sale_month"], ["product", "subject_area"]
MEASURES = [c for c in schemas.PRODUCT_MART_SCHEMA.fieldNames() if c not in KEYS]

SUMMED = [
    T.StructField("money", T.DecimalType(38, 4)), T.StructField("units", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("price_cents", T.DecimalType(38, 0)), T.StructField("prices", T.LongType())]
SUMS = T.StructType([f for f in schemas.PRODUCT_MART_SCHEMA.fields if f.name in KEYS] + SUMMED)
CHANGES = T.StructType(schemas.PRODUCT_MART_SCHEMA.fields + [
    T.StructField("change", T.StringType()), T.StructField("old_total_revenue", T.DoubleType()),
    T.StructField("old_revenue_rank", T.IntegerType())])


def mart_sums(silver: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Exact sums per mart row; those of separate deliveries can be added up."""
    cents = F.round(F.col("avg_unit_price") * 100).try_cast("decimal(28,0)")
    return _typed(silver.groupBy(*keys).agg(
        F.sum(exact_money("revenue")).alias("money"), F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("rows"),
        F.sum(cents).alias("price_cents"), F.count(cents).alias("prices")), keys)


def _typed(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sums.select(*keys, *[F.col(f.name).cast(f.dataType) for f in SUMMED])


def added(sums: DataFrame, more: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The sums of both tables, by mart row."""
    both = sums.unionByName(more).groupBy(*keys)
    return _typed(both.agg(*[F.sum(f.name).alias(f.name) for f in SUMMED]), keys)


def mart_rows(sums: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """A mart's measures from its sums, without rank and change."""
    price = quotient_half_up(F.col("price_cents"), F.col("prices").cast("decimal(38,0)") * 100, 2)
    return sums.select(*keys, F.round("money", 2).cast("double").alias("total_revenue"), F.col("units").alias("total_units"),
                       F.col("rows").alias("record_count"), price.alias("avg_unit_price"))


def restated(published: DataFrame, sums: DataFrame, new: DataFrame) -> DataFrame:
    """The mart after ``new`` sums were added to those of ``published``: ``sums`` holds both.

    Ranks are taken anew in the months of ``new`` and previous periods in its series. All other
    rows keep what was published.
    """
    rows = mart_rows(sums)
    ranked = marts.rank_in_period(rows.join(new.select(*MONTH).distinct(), MONTH, "left_semi"), MONTH)
    series = rows.join(new.select(*SERIES).distinct(), SERIES, "left_semi")
    moved = marts.previous_value(series, SERIES, ["sale_year", "sale_month", "category"])
    old = published.select(*KEYS, F.col("revenue_rank").alias("old_rank"), F.col("prev_revenue").alias("old_prev"))
    out = (rows.join(old, KEYS, "left")
           .join(ranked.select(*KEYS, "revenue_rank"), KEYS, "left")
           .join(moved.select(*KEYS, "prev_revenue", F.lit(True).alias("moved")), KEYS, "left"))
    out = out.withColumns({"revenue_rank": F.coalesce("revenue_rank", "old_rank"),
                           "prev_revenue": F.when(F.col("moved"), F.col("prev_revenue")).otherwise(F.col("old_prev"))})
    return marts.add_percent_change(out).select(*schemas.PRODUCT_MART_SCHEMA.fieldNames())


def changed_rows(published: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Rows of ``refreshed`` that ``published`` lacks, or has with another measure."""
    old = published.select(*KEYS, F.struct(*MEASURES).alias("old"))
    both = refreshed.join(old, KEYS, "left").where(~F.struct(*MEASURES).eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "added").otherwise("changed")
    return both.select(*refreshed.columns, change.alias("change"), F.col("old.total_revenue").alias("old_total_revenue"),
                       F.col("old.revenue_rank").alias("old_revenue_rank"))


def records_so_far(spark: SparkSession, base: str) -> DataFrame:
    """The ids of all records that earlier refreshes of ``base`` have decided on."""
    done = [f"{base}/records/{folder.rpartition('/')[2]}" for folder in versions.complete(spark, base)]
    return spark.read.schema("record_id string").parquet(*done) if done else spark.createDataFrame([], "record_id string")


def refresh_product_mart(spark: SparkSession, deliveries: DataFrame, base: str, as_of: str | _dt.date | None = None) -> DataFrame:
    """Add ``deliveries`` to the mart under ``base`` and return the mart rows that this added or changed.

    ``deliveries`` are raw sales that landed after all earlier ones; the first call builds the
    mart. The mart, its sums, the list of changes and the new records become current together, so
    a run that fails can be repeated with the same deliveries. Read the mart with
    :func:`read_product_mart`.
    """
    base = base.rstrip("/")
    published, before = read_product_mart(spark, base), current_part(spark, base, "sums", SUMS)
    known = records_so_far(spark, base)

    def write(folder: str) -> None:
        records = f"{base}/records/{folder.rpartition('/')[2]}"
        first = cleaning.dedupe(cleaning.prepare(deliveries)).join(known, "record_id", "left_anti")
        first.write.parquet(records)
        silver = cleaning.finish(cleaning.keep_valid_values(spark.read.schema(first.schema).parquet(records), as_of))
        mart_sums(silver).write.parquet(f"{folder}/new_sums")
        new = spark.read.schema(SUMS).parquet(f"{folder}/new_sums")
        added(before, new).write.parquet(f"{folder}/sums")
        restated(published, spark.read.schema(SUMS).parquet(f"{folder}/sums"), new).write.parquet(f"{folder}/mart")
        mart = spark.read.schema(schemas.PRODUCT_MART_SCHEMA).parquet(f"{folder}/mart")
        changed_rows(published, mart).write.parquet(f"{folder}/changes")

    return spark.read.schema(CHANGES).parquet(versions.replace(spark, base, write) + "/changes")


def read_product_mart(spark: SparkSession, base: str) -> DataFrame:
    """The mart as of the last complete refresh of ``base``; no rows before the first."""
    return current_part(spark, base, "mart", schemas.PRODUCT_MART_SCHEMA)


def current_part(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` in the last complete version of ``base``; no rows before the first."""
    folder = versions.current(spark, base)
    return spark.read.schema(schema).parquet(f"{folder}/{name}") if folder else spark.createDataFrame([], schema)
