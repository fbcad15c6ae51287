"""Monthly and quarterly marts and the period-over-period window columns.

Aggregates run as partial plus final hash aggregates, so the shuffle carries one row
per group and map task however skewed the input; windows then run on the small
aggregated table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcast.functions import half_up_mean, money_total, percent_change
from rxcast.session import ensure_checkpoint_dir

PRODUCT_KEYS = ["sale_year", "sale_month", "category", "product", "subject_area"]
TEAM_KEYS = ["sale_year", "sale_month", "sales_team", "category"]
QUARTER_KEYS = ["sale_year", "sale_quarter", "category", "product", "subject_area"]
REGION_KEYS = ["sale_year", "sale_month", "region", "category"]

MEASURES = ["total_revenue", "total_units", "record_count", "avg_unit_price"]


def measures(with_price: bool = True) -> list[Column]:
    cols = [
        money_total("revenue").alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("record_count"),
    ]
    if with_price:
        cols.append(half_up_mean("avg_unit_price").alias("avg_unit_price"))
    return cols


def summarize(silver: DataFrame, keys: Sequence[str], with_price: bool = True) -> DataFrame:
    """Revenue (exact, rounded), units, rows and mean unit price per group of ``keys``."""
    return silver.groupBy(*keys).agg(*measures(with_price))


def rank_in_period(df: DataFrame, period: Sequence[str], measure: str = "total_revenue",
                   name: str = "revenue_rank") -> DataFrame:
    """Rank within each period, highest first; ties share a rank and leave a gap."""
    w = Window.partitionBy(*period).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w))


def spread_rank(df: DataFrame, period: Sequence[str], measure: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """``rank()`` within each period by descending ``measure``, without one task per period.

    A window partitioned by period sorts each period in a single task, which caps the
    parallelism at the number of periods however large they grow. Instead the rows are
    range-partitioned on ``(period, measure desc)`` -- equal keys always share a
    partition, and earlier partitions hold strictly larger values of the same period --
    ranked within each (partition, period), and shifted by the number of rows of that
    period in earlier partitions. Those offsets come from a table of at most
    ``partitions x periods`` rows, which is broadcast back.

    The range-partitioned rows are checkpointed once to the shared checkpoint folder,
    so the ranking and the offsets read them instead of recomputing the input.
    """
    period = list(period)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism * 2, 1)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in period], F.col(measure).desc())
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = F.rank().over(Window.partitionBy("_pid", *period).orderBy(F.col(measure).desc()))
    ranked = ranged.withColumn("_local", local)
    counts = ranged.groupBy("_pid", *period).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*period).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranked.join(F.broadcast(offsets), ["_pid", *period])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_pid", "_local", "_offset")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   measure: str = "total_revenue", name: str = "prev_revenue") -> DataFrame:
    """The measure of the preceding row of the same keys (not the calendar period before)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.lag(measure, 1).over(w))


def add_percent_change(df: DataFrame, current: str = "total_revenue",
                       previous: str = "prev_revenue", name: str = "revenue_change") -> DataFrame:
    return df.withColumn(name, percent_change(current, previous))


def with_period_change(df: DataFrame, period: Sequence[str], series: Sequence[str],
                       order: Sequence[str]) -> DataFrame:
    ranked = rank_in_period(df, period)
    lagged = previous_value(ranked, series, order)
    return add_percent_change(lagged)


def product_monthly_mart(silver: DataFrame) -> DataFrame:
    """Monthly revenue per product, category and subject area with rank and change."""
    mart = summarize(silver, PRODUCT_KEYS)
    out = with_period_change(
        mart,
        period=["sale_year", "sale_month"],
        series=["product", "subject_area"],
        order=["sale_year", "sale_month", "category"],
    )
    return out.select(*PRODUCT_KEYS, *MEASURES, "revenue_rank", "prev_revenue", "revenue_change")


def product_quarterly_mart(silver: DataFrame) -> DataFrame:
    """Quarterly revenue per product, category and subject area with rank and change."""
    mart = summarize(silver, QUARTER_KEYS)
    out = with_period_change(
        mart,
        period=["sale_year", "sale_quarter"],
        series=["product", "subject_area"],
        order=["sale_year", "sale_quarter", "category"],
    )
    return out.select(*QUARTER_KEYS, *MEASURES, "revenue_rank", "prev_revenue", "revenue_change")


def team_monthly_mart(silver: DataFrame) -> DataFrame:
    """Monthly revenue, units, rows and mean unit price per sales team and category."""
    return summarize(silver, TEAM_KEYS).select(*TEAM_KEYS, *MEASURES)


def team_revenue_change(team_mart: DataFrame) -> DataFrame:
    """Team mart rows with the previous row's revenue and the percentage change."""
    lagged = previous_value(team_mart, ["sales_team", "category"], ["sale_year", "sale_month"])
    return add_percent_change(lagged).select(*TEAM_KEYS, *MEASURES, "prev_revenue", "revenue_change")


def region_monthly_revenue(silver: DataFrame) -> DataFrame:
    return summarize(silver, REGION_KEYS).select(*REGION_KEYS, *MEASURES)


def zip_monthly_revenue(silver: DataFrame) -> DataFrame:
    keys = ["sale_year", "sale_month", "zip_code", "product"]
    return summarize(silver, keys, with_price=False).select(
        *keys, "total_revenue", "total_units", "record_count")


def account_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per account and month: revenue, units, rows and distinct products.

    Products are counted from a first aggregate on (month, account, product), so the
    one very large account is combined map-side instead of shipping its rows.
    """
    keys = ["sale_year", "sale_month", "account_id"]
    per_product = silver.groupBy(*keys, "product").agg(
        F.sum(F.col("revenue").try_cast("decimal(18,4)")).alias("_rev"),
        F.sum("units_sold").cast("long").alias("_units"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = per_product.groupBy(*keys).agg(
        F.round(F.sum("_rev"), 2).cast("double").alias("total_revenue"),
        F.sum("_units").cast("long").alias("total_units"),
        F.sum("_rows").cast("long").alias("record_count"),
        F.count("product").alias("product_count"),
    )
    return out.select(*keys, "total_revenue", "total_units", "record_count", "product_count")


def rep_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per representative and month: revenue, units, rows, distinct accounts and rank."""
    keys = ["sale_year", "sale_month", "rep_id"]
    per_account = silver.groupBy(*keys, "account_id").agg(
        F.sum(F.col("revenue").try_cast("decimal(18,4)")).alias("_rev"),
        F.sum("units_sold").cast("long").alias("_units"),
        F.count(F.lit(1)).alias("_rows"),
    )
    reps = per_account.groupBy(*keys).agg(
        F.round(F.sum("_rev"), 2).cast("double").alias("total_revenue"),
        F.sum("_units").cast("long").alias("total_units"),
        F.sum("_rows").cast("long").alias("record_count"),
        F.count("account_id").alias("account_count"),
    )
    ranked = spread_rank(reps, ["sale_year", "sale_month"], "total_revenue", "rep_rank")
    return ranked.select(*keys, "total_revenue", "total_units", "record_count",
                         "account_count", "rep_rank")
