"""Every version of every sale record, with the time during which it was valid."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.functions import run_time


def record_history(sales: DataFrame) -> DataFrame:
    """One row per version of a record: its fields, ``version_no``, ``valid_from``, ``valid_to``, ``is_current``.

    Of the rows of a record that landed at one time, that of the largest file name counts (then
    the largest fields, so that the choice never depends on partitioning). A version starts where
    a field differs from the row before, with nulls, and NaNs, equal to each other. So a value
    that returns is a new version, and an unchanged delivery is none. Rows without an id are left out.

    Copies are cut to one per landing before the shuffle. A record then has at most one row per
    landing time, whatever its number of copies.
    """
    landing = Window.partitionBy("record_id", "received_at").orderBy(
        F.col("source_file").desc(), *[F.col(c).desc_nulls_last() for c in schemas.RAW_COLUMNS[1:]])
    landed = sales.where(F.col("record_id").isNotNull()).select(*schemas.RAW_COLUMNS, "source_file", "received_at")
    landed = landed.withColumn("_place", F.row_number().over(landing)).where("_place = 1").drop("_place")

    by_time = Window.partitionBy("record_id").orderBy("received_at")
    fields = F.struct(*schemas.RAW_COLUMNS)
    changed = ~fields.eqNullSafe(F.lag(fields).over(by_time))
    versions = landed.withColumn("_changed", changed).where("_changed")
    until = F.lead("received_at").over(by_time)
    return versions.select(
        *schemas.RAW_COLUMNS, "source_file", F.row_number().over(by_time).alias("version_no"),
        F.col("received_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def valid_at(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The version of every record that was valid at ``moment``: what a report of that time was built from."""
    then = run_time(moment)
    return history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
