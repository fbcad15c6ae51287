"""Append-only bronze ingest of delivered CSV files as they land.

The file source records every file it has taken in the checkpoint, so each file is
read exactly once and a file name already taken is not read again; a file always
falls wholly into one micro-batch. Files are read line by line (splittable, so a very
large file is spread over tasks), numbered per file and parsed with the same rules as
the batch ingest. Each micro-batch is appended under its own ``batch_id``
sub-partition with dynamic partition overwrite: a batch replayed after a stop replaces
only its own files, and earlier batches are never rewritten. The ingest time is the
micro-batch's timestamp, which a replayed batch reuses from the offset log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxcast import schemas
from rxcast.sources import feed_csv
from rxcast.sources.layers import with_partition_copies
from rxcast.streaming import ANY_AGE


def bronze_batch(batch: DataFrame) -> DataFrame:
    """Bronze rows of one micro-batch of landed lines (with ``_metadata`` and ``_batch_at``)."""
    lines = feed_csv.number_lines(batch, keep=["_batch_at"])
    return feed_csv.bronze_rows(lines, at="_batch_at")


def start_bronze_ingest(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start the incremental ingest; with ``available_now`` it stops once landed files are in."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_dir).select("value", "_metadata", F.current_timestamp().alias("_batch_at"))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = with_partition_copies(bronze_batch(batch), schemas.BRONZE_PARTITIONS)
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*schemas.BRONZE_PARTITIONS, "batch_id").parquet(bronze_path))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
