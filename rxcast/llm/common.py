"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcast.session import work_dir


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps then read a table that survives the loss of any executor, and the work
    behind it is done once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def crc_bucket(doc_id: str, buckets: int):
    """The checksum fold of a document id, from 0; a null id is in no fold (-1)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % buckets, F.lit(-1))


_shipped: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Functions of these operators then run on executors that have no install of the package,
    and what a worker has loaded or remembered serves its later tasks too.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    archive = shutil.make_archive(str(Path(tempfile.mkdtemp(prefix="package-"), package.name)), "zip", package.parent, package.name)
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
