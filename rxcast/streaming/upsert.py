"""Latest-wins merge of delivered batches into silver, one atomic commit per batch.

The table is kept merge-on-read, so merging a batch costs in proportion to the batch,
not to the table:

* each micro-batch's rows are prepared (date, required fields, defaults, text), cut to
  the latest version per record within the batch, stamped with the merge time and
  appended to a change log under ``log/batch_id=<id>``; a replayed batch overwrites
  its own folder only (dynamic partition overwrite);
* the batch becomes visible only when its id is appended to the commit log, so
  readers see a batch entirely or not at all, and a batch already committed is skipped
  when replayed after a stop;
* readers take the last compacted snapshot plus every committed batch after it and
  keep each record's current version -- the latest landing, then the largest file
  name -- with the same group-limited dedupe as silver; the record is in the table only
  if that version passes the value filters, so a refund or correction updates or
  removes it;
* :func:`compact` folds the log into a new snapshot (invalid current versions are kept
  there as tombstones, so an older copy arriving later cannot bring a record back).

``silver_processed_at`` of a row is the merge time of the batch that delivered its
current version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxcast import schemas
from rxcast.operators import cleaning
from rxcast.session import path_exists
from rxcast.sources.layers import COMPRESSION, read_layer, write_layer
from rxcast.streaming import ANY_AGE

STATE_SCHEMA = T.StructType(schemas.SILVER_SCHEMA.fields + [T.StructField("_valid", T.BooleanType(), True)])
DERIVED = ["sale_year", "sale_month", "sale_quarter", "avg_unit_price"]
COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def latest_first() -> list:
    """Current version first: latest landing, then largest file name, then earliest merge."""
    return [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
            F.col("silver_processed_at").asc()]


def _commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit log, or None before the first commit."""
    log = f"{table_dir}/_commits"
    return spark.read.schema(COMMIT_SCHEMA).parquet(log) if path_exists(spark, log) else None


def _commit(spark: SparkSession, table_dir: str, batch_id: int, kind: str, at: _dt.datetime) -> None:
    spark.createDataFrame([(batch_id, kind, at)], COMMIT_SCHEMA).write.mode("append").parquet(f"{table_dir}/_commits")


def committed_batches(spark: SparkSession, table_dir: str) -> tuple[int | None, int | None]:
    """``(last committed batch, batch id of the last snapshot)``, None where absent."""
    log = _commits(spark, table_dir)
    if log is None:
        return None, None
    row = log.agg(F.max(F.when(F.col("kind") == "batch", F.col("batch_id"))),
                  F.max(F.when(F.col("kind") == "snapshot", F.col("batch_id")))).first()
    return (None if row[0] is None else int(row[0])), (None if row[1] is None else int(row[1]))


def read_state(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Every record's current version (valid or not) as of the last committed batch."""
    last, snap = committed_batches(spark, table_dir)
    if last is None and snap is None:
        return None
    parts = []
    if snap is not None:
        parts.append(read_layer(spark, f"{table_dir}/snapshot/v={snap}", STATE_SCHEMA, schemas.SILVER_PARTITIONS))
    if last is not None and (snap is None or last > snap):
        batches = _commits(spark, table_dir).where((F.col("kind") == "batch") & (F.col("batch_id") > (snap or -1)))
        log = read_layer(spark, f"{table_dir}/log", STATE_SCHEMA, keep=["batch_id"])
        parts.append(log.join(batches.select("batch_id"), "batch_id", "left_semi").drop("batch_id"))
    state = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # Columns that follow from others are left out of the shuffle and computed again after it.
    current = cleaning.dedupe(state.drop(*DERIVED), "record_id", latest_first())
    return cleaning.add_unit_price(cleaning.add_calendar_parts(current)).select(*state.columns)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged silver table as of the last committed batch."""
    state = read_state(spark, table_dir)
    if state is None:
        return spark.createDataFrame([], schemas.SILVER_SCHEMA)
    return state.where(F.col("_valid")).select(*schemas.SILVER_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str,
                as_of: str | _dt.date | None = None) -> None:
    """Append one delivered batch to the change log and commit it as ``batch_id``."""
    last, snap = committed_batches(spark, table_dir)
    if (last is not None and last >= batch_id) or (snap is not None and snap >= batch_id):
        return
    merged_at = _dt.datetime.now(_dt.timezone.utc)
    # Same choice among a batch's copies as the batch form (latest_versions): ranked on
    # the prepared values, before text is standardised.
    current = cleaning.dedupe(cleaning.prepare(batch), "record_id", latest_first()[:2])
    latest = (cleaning.finish(current, at=merged_at).withColumn("_valid", cleaning.valid_values(as_of))
              .select(*STATE_SCHEMA.fieldNames()))
    (latest.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy("batch_id").parquet(f"{table_dir}/log"))
    _commit(spark, table_dir, batch_id, "batch", merged_at)


def compact(spark: SparkSession, table_dir: str) -> int | None:
    """Fold every committed batch into a new snapshot; returns its batch id."""
    last, snap = committed_batches(spark, table_dir)
    if last is None or (snap is not None and snap >= last):
        return snap
    state = read_state(spark, table_dir)
    write_layer(state, f"{table_dir}/snapshot/v={last}", schemas.SILVER_PARTITIONS)
    _commit(spark, table_dir, last, "snapshot", _dt.datetime.now(_dt.timezone.utc))
    return last


def start_silver_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        as_of: str | _dt.date | None = None, available_now: bool = True,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Stream landed sales Parquet files and merge every micro-batch into ``table_dir``."""
    stream = spark.readStream.option("maxFileAge", ANY_AGE).schema(schemas.SALES_SCHEMA).parquet(source_dir)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_batch(df.sparkSession, df, batch_id, table_dir, as_of)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
