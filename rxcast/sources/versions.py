"""Folders that are replaced as a whole: written aside, then switched in one step.

Spark's overwrite deletes the old files before the new ones are complete, so a run that
fails halfway leaves readers nothing, and one that reads meanwhile finds a part. Here every
run writes a folder of its own under ``_versions``, and one row appended to ``_commits`` makes
it the current one. Until then, and for ever if the run fails, readers find the last complete
version. One writer at a time is assumed.

Older versions stay, since someone may still be reading them: ``superseded`` lists those that
the owner of the storage may delete.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcast.session import path_exists

COMMITS = "number long, version string, committed_at timestamp"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    """The commit log of ``path``, empty before the first commit."""
    log = f"{path}/_commits"
    return spark.read.schema(COMMITS).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], COMMITS)


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    last = _commits(spark, path).agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    return (last["number"], last["version"]) if last else (0, None)


def _folder(path: str, version: str) -> str:
    return f"{path}/_versions/{version}"


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current version of ``path``.

    Returns that folder. If ``write`` fails, its error is raised and nothing changes for readers.
    """
    path = path.rstrip("/")
    version = uuid.uuid4().hex
    write(_folder(path, version))
    row = (_latest(spark, path)[0] + 1, version, _dt.datetime.now(_dt.timezone.utc))
    spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/_commits")
    return _folder(path, version)


def current(spark: SparkSession, path: str) -> str | None:
    """The folder of the last complete version of ``path``, None before the first."""
    path = path.rstrip("/")
    version = _latest(spark, path)[1]
    return version and _folder(path, version)


def complete(spark: SparkSession, path: str) -> list[str]:
    """The folders of all complete versions, oldest first."""
    path = path.rstrip("/")
    return [_folder(path, row["version"]) for row in _commits(spark, path).orderBy("number").collect()]


def superseded(spark: SparkSession, path: str) -> list[str]:
    """The folders of earlier complete versions, oldest first."""
    return complete(spark, path)[:-1]
