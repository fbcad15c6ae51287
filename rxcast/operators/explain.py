"""Reports that explain revenue figures: what moved them, and what is still missing from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcast.functions import exact_money
from rxcast.functions.columns import quotient_half_up, utc_date

# Exact sums are divided as whole numbers of 1/10,000 of the currency.
_FRACTION = 10_000


def revenue_change_drivers(silver: DataFrame, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    """Per product and region: how much of the change in revenue came from units, how much from price.

    The volume effect is the change in units at the old price, the price effect the change in
    price on the new units. Where only one year has sales, all of the change is volume. Both add
    up to the change, but for their own rounding.
    """
    def total(value: Column, year: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("sale_year") == year, value)), F.lit(0)).cast("decimal(38,0)")

    money = exact_money("revenue") * _FRACTION
    sums = silver.where(F.col("sale_year").isin(old_year, new_year)).groupBy("product", "region").agg(
        total(money, old_year).alias("old"), total(money, new_year).alias("new"),
        total(F.col("units_sold"), old_year).alias("old_units"), total(F.col("units_sold"), new_year).alias("new_units"))
    old, new, old_units, new_units = map(F.col, ("old", "new", "old_units", "new_units"))
    both = (old_units > 0) & (new_units > 0)
    one = F.lit(1).cast("decimal(38,0)")
    amount = lambda number, over=one: quotient_half_up(number.cast("decimal(38,0)"), (over * _FRACTION).cast("decimal(38,0)"), 2)
    return sums.select(
        "product", "region", amount(old).alias("old_revenue"), amount(new).alias("new_revenue"),
        F.when(both, amount((new_units - old_units) * old, old_units)).otherwise(amount(new - old)).alias("volume_effect"),
        F.when(both, amount(new * old_units - old * new_units, old_units)).otherwise(0.0).alias("price_effect"))


def months_between(earlier: Column, later: Column) -> Column:
    """Calendar months from one date's month to another's."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def completeness(sums: DataFrame) -> DataFrame:
    """(reach, completeness): the share of a month's revenue that has arrived after ``reach`` months.

    ``sums`` has the revenue (money) of sale months by their ``reach`` and the ``age`` at which
    it arrived. How much revenue grows from one age to the next is taken from all months that
    are old enough to show it; what a month still lacks is the product of the growth ahead of it.
    One row per age or reach is all that is ordered here: as many as there are calendar months.
    """
    none = F.lit(0).cast("decimal(38,4)")
    events = sums.select(F.inline(F.array(
        F.struct(F.col("age").alias("months"), F.col("money").cast("decimal(38,4)").alias("arrived"), none.alias("left")),
        F.struct(F.col("reach").alias("months"), none.alias("arrived"), F.col("money").cast("decimal(38,4)").alias("left")))))
    steps = events.groupBy("months").agg(*[F.sum(c).cast("decimal(38,4)").alias(c) for c in ("arrived", "left")])
    in_order = Window.partitionBy(F.lit(1)).orderBy("months")
    before = F.sum(F.col("arrived") - F.col("left")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).cast("double")
    growth = F.when(before > 0, (before + F.col("arrived").cast("double")) / before).otherwise(1.0)
    ahead = F.product("growth").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    return steps.withColumn("growth", growth).select(F.col("months").alias("reach"), (1 / F.coalesce(ahead, F.lit(1.0))).alias("completeness"))


def unfinished_month_estimates(silver: DataFrame, last_day: str | Column) -> DataFrame:
    """Per sale month and product: revenue so far, and what it will come to once late sales are in.

    ``silver`` holds the sales received up to ``last_day``, the end of a calendar month, with
    their ``received_at``. See :func:`completeness`.
    """
    last_day = F.lit(last_day).cast("date") if isinstance(last_day, str) else last_day
    age = F.greatest(months_between(F.col("sale_date"), utc_date("received_at")), F.lit(0))
    sums = silver.groupBy("sale_year", "sale_month", "product", age.alias("age"),
                          months_between(F.col("sale_date"), last_day).alias("reach")).agg(F.sum(exact_money("revenue")).alias("money"))
    months = sums.groupBy("sale_year", "sale_month", "product", "reach").agg(F.sum("money").alias("money"))
    found = months.join(completeness(sums), "reach")
    return found.select(
        "sale_year", "sale_month", "product", F.round("money", 2).cast("double").alias("reported_revenue"), "completeness",
        F.round(F.col("money").cast("double") / F.col("completeness"), 2).alias("expected_revenue"))
