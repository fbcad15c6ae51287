"""Headered CSV export and read-back that round-trips every value exactly.

Spark's CSV reader maps both an unquoted and a quoted empty field to null. The writer
leaves null unquoted and writes empty text as ``""``; the reader maps quoted empties to
a marker character and back to empty text. Text that itself starts with the marker is
escaped by doubling it, so no value is ever confused. Leading and trailing spaces are
kept (the writer would otherwise trim them), doubles are written in shortest
round-trip form, and timestamps as ISO-8601 text with their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast.sources import versions

_EMPTY_MARK = "\u0001"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def _escape_text(c: str) -> F.Column:
    col = F.col(c)
    return F.when(col.startswith(_EMPTY_MARK), F.concat(F.lit(_EMPTY_MARK), col)).otherwise(col)


def _unescape_text(c: str) -> F.Column:
    col = F.col(c)
    return (F.when(col == _EMPTY_MARK, F.lit(""))
            .when(col.startswith(_EMPTY_MARK), F.expr(f"substring(`{c}`, 2)"))
            .otherwise(col))


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write headered CSV part files to a folder (one file only when asked), replacing it."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    out = df.select(*[_escape_text(c).alias(c) if c in strings else F.col(c) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    (out.write.mode(mode).options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (never inferred)."""
    df = (spark.read.schema(schema).options(**_COMMON).option("multiLine", True)
          .option("mode", "FAILFAST").option("nullValue", "").option("emptyValue", _EMPTY_MARK)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[_unescape_text(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def publish(df: DataFrame, base_uri: str, key: str = "forecasts/sales_forecast.csv") -> str:
    """Write ``df`` as headered CSV under ``base_uri/key`` and return the folder that holds it.

    It replaces what the key held in one step (see :mod:`rxcast.sources.versions`), so a failed
    run leaves the last complete table published. Executors write their part files straight to
    the target store (any Hadoop file system URI: ``s3a://``, ``abfss://``, ``file://``); the
    driver moves no data.
    """
    target = f"{base_uri.rstrip('/')}/{key.lstrip('/')}"
    return versions.replace(df.sparkSession, target, lambda folder: write_csv(df, folder))


def read_published(spark: SparkSession, base_uri: str, key: str, schema: T.StructType) -> DataFrame:
    """The rows last published under ``base_uri/key``; none before the first time."""
    folder = versions.current(spark, f"{base_uri.rstrip('/')}/{key.lstrip('/')}")
    return read_csv(spark, folder, schema) if folder else spark.createDataFrame([], schema)
