"""Silver kept current as sale rows arrive, where a record's first arrival decides it.

Rows are prepared (date, required fields, defaults) without state. A streaming
aggregate per record id then keeps the minimum of
``(micro-batch time, landing time, file name, other fields)`` -- the first arriving
row, with the earliest landing winning inside a micro-batch -- together with the
latest micro-batch time that saw the id. The aggregate state lives in the checkpoint's
state store (JVM side, no Python worker), so stops and restarts change nothing.

In update mode each micro-batch emits the ids it touched; an id is decided in this
batch exactly when its first and latest batch times are equal. Those rows pass the
value filters and are appended to silver under a ``batch_id`` sub-partition written
with dynamic partition overwrite, so a replayed batch replaces its own files instead
of adding copies. A record whose first row fails the value filters stays decided and
never appears. Nothing is dropped for arriving late: there is no watermark.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxcast import schemas
from rxcast.operators import cleaning
from rxcast.session import apply_settings, start_stateful
from rxcast.sources.layers import with_partition_copies
from rxcast.streaming import ANY_AGE

_TIE_BREAK = [c for c in schemas.SALES_COLUMNS if c not in ("record_id", "received_at", "source_file")]
#: Tie-break fields that may still be null in prepared rows.
_NULLABLE = {c for c in _TIE_BREAK if c not in schemas.REQUIRED_COLUMNS and c not in schemas.DEFAULT_FILLS}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless the session already chose a store.

    The store does not count its rows, which would take one more lookup for every row written.
    """
    store = "spark.sql.streaming.stateStore"
    apply_settings(spark, {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.trackTotalNumberOfRows": "false",
    })


def decide_first(prepared: DataFrame) -> DataFrame:
    """Stateful: per record id, its first arriving prepared row and the latest batch time seen."""
    # A field that may be null sorts nulls last, as the batch silver does. The fields make up
    # the whole row, so the state holds each value once.
    order = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) if c in _NULLABLE else F.col(c)
             for c in ("received_at", "source_file", *_TIE_BREAK)]
    key = F.struct(F.col("_arrival").alias("arrival"), *order)
    stamped = prepared.withColumn("_arrival", F.current_timestamp())
    return stamped.groupBy("record_id").agg(F.min(key).alias("_first"), F.max("_arrival").alias("_last"))


def newly_decided(decided: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """From one micro-batch of :func:`decide_first`: rows decided in it, as silver rows."""
    fresh = decided.where(F.col("_first.arrival") == F.col("_last"))
    fields = [F.col(f"_first.{c}.v" if c in _NULLABLE else f"_first.{c}").alias(c) for c in schemas.SALES_COLUMNS if c != "record_id"]
    rows = fresh.select("record_id", *fields, F.col("_first.arrival").alias("_arrival"))
    kept = cleaning.keep_valid_values(rows, as_of)
    out = cleaning.stamp_processed(
        cleaning.add_unit_price(cleaning.add_calendar_parts(cleaning.standardize_text(kept))))
    out = out.withColumn("silver_processed_at", F.col("_arrival"))
    return out.select(*cleaning.silver_columns(out.drop("_arrival")))


def start_silver_first_wins(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str,
                            as_of: str | _dt.date | None = None, available_now: bool = True,
                            processing_time: str = "1 minute",
                            state_partitions: int | None = None) -> StreamingQuery:
    """Stream landed sales Parquet files into a silver layer partitioned by category and year."""
    use_rocksdb_state(spark)
    stream = spark.readStream.option("maxFileAge", ANY_AGE).schema(schemas.SALES_SCHEMA).parquet(source_dir)
    decided = decide_first(cleaning.prepare(stream))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = with_partition_copies(newly_decided(batch, as_of), schemas.SILVER_PARTITIONS)
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*schemas.SILVER_PARTITIONS, "batch_id").parquet(silver_path))

    writer = (decided.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return start_stateful(spark, writer, state_partitions)
