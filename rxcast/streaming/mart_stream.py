"""Running monthly product totals over the streaming silver layer.

A second stream watches the silver layer for new files. For every silver batch that they
belong to, it sums up the whole batch as it stands and stores the sums under that batch's id,
in place of earlier ones. A silver batch that is written again after a stop thus replaces
its own sums, and every record counts once. Reading the totals adds up the batches. Late rows
count in their own sale month, and no month is ever closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxcast import schemas
from rxcast.functions import exact_money
from rxcast.operators.marts import PRODUCT_KEYS
from rxcast.sources.layers import read_layer
from rxcast.streaming import ANY_AGE

TOTAL_COLUMNS = PRODUCT_KEYS + ["total_revenue", "total_units", "record_count", "avg_unit_price"]


def batch_sums(silver: DataFrame) -> DataFrame:
    """Exact sums per silver batch and mart row: decimal revenue, and unit prices in cents."""
    return silver.groupBy("batch_id", *PRODUCT_KEYS).agg(
        F.sum(exact_money("revenue")).alias("_rev"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.round(F.col("avg_unit_price") * 100).try_cast("decimal(28,0)")).alias("_cents"),
    )


def finish_totals(df: DataFrame) -> DataFrame:
    """Round the running sums the way the batch mart does."""
    s = F.col("_cents").cast("decimal(38,0)")
    n = F.col("record_count").cast("decimal(38,0)")
    num = F.abs(s) * 2 + n
    q = ((num - F.pmod(num, n * 2)) / (n * 2)).cast("decimal(38,0)")
    return df.select(
        *PRODUCT_KEYS,
        F.round(F.col("_rev"), 2).cast("double").alias("total_revenue"),
        "total_units", "record_count",
        (F.signum(s) * q / 100).cast("double").alias("avg_unit_price"),
    )


def start_product_totals(spark: SparkSession, silver_dir: str, totals_dir: str, checkpoint: str,
                         available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the sums of every silver batch current under ``totals_dir``."""
    folders = T.StructType([T.StructField(c, T.StringType()) for c in (*schemas.SILVER_PARTITIONS, "batch_id")])
    files = spark.readStream.option("maxFileAge", ANY_AGE).schema(folders).parquet(silver_dir)

    def replace(changed: DataFrame, _: int) -> None:
        ids = [r.batch_id for r in changed.select("batch_id").distinct().collect()]
        silver = read_layer(changed.sparkSession, silver_dir, schemas.SILVER_SCHEMA, schemas.SILVER_PARTITIONS, keep=["batch_id"])
        (batch_sums(silver.where(F.col("batch_id").isin(ids))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(totals_dir))

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(replace)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The totals over all silver batches, rounded as the batch mart rounds them."""
    sums = spark.read.parquet(totals_dir).groupBy(*PRODUCT_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("_rev", "total_units", "record_count", "_cents")])
    return finish_totals(sums)
