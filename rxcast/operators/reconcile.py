"""Forecasts on three levels that add up: product and region, product, and the whole business.

Every series is forecast on its own first. Small series are noisy and large ones smooth, so the
sum of the parts and the forecast of the whole disagree. They are then moved together: of all
estimates that add up, those are taken that lie closest to the first ones, where a distance counts
the less the wider a series' interval is. On a tree this least-squares problem has an exact
solution in two passes, parts to whole and back, which are plain sums and joins by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcast.functions import exact_money
from rxcast.operators.forecast import PERIODS, additive_forecast, revenue_series
from rxcast.session import ensure_checkpoint_dir

LEVELS = {"product_region": ["product", "region"], "product": ["product"], "total": []}


def filled_series(silver: DataFrame) -> DataFrame:
    """``(product, region, ds, y)`` with a row for every month of silver's history, zero without sales."""
    ensure_checkpoint_dir(silver.sparkSession)
    seen = revenue_series(silver, LEVELS["product_region"]).checkpoint()
    first, last = seen.agg(F.min("ds"), F.max("ds")).first()
    if first is None:
        return seen
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("ds")
    every = seen.select("product", "region").distinct().select("product", "region", months)
    return every.join(seen, ["product", "region", "ds"], "left").fillna(0.0, ["y"])


def at_all_levels(series: DataFrame) -> DataFrame:
    """``(level, product, region, ds, y)``: the series and their sums by product and in total."""
    found = None
    for level, keys in LEVELS.items():
        columns = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("product", "region")]
        total = series.groupBy(*keys, "ds").agg(F.round(F.sum(exact_money("y")), 2).cast("double").alias("y"))
        rows = total.select(F.lit(level).alias("level"), *columns, "ds", "y")
        found = rows if found is None else found.unionByName(rows)
    return found


def _blend(own: Column, own_var: Column, parts: Column, parts_var: Column) -> Column:
    """The mean of an estimate and the sum of its parts, weighted by how sure each is."""
    return (own * parts_var + parts * own_var) / (own_var + parts_var)


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Shift ``forecasts`` of all levels so that regions sum to products and products to the total.

    Bounds move with their estimate and keep their width; they need not add up.
    """
    width = (F.col("upper_bound") - F.col("lower_bound")) / 2
    base = forecasts.select("date", "level", "product", "region", F.col("forecasted_revenue").alias("est"),
                            (width * width + 0.01).alias("var"), "lower_bound", "upper_bound")
    leaf, product, total = (base.where(F.col("level") == level) for level in LEVELS)

    # Parts to whole: what each product, then the total, comes to when its parts are heard too.
    sums = leaf.groupBy("date", "product").agg(F.sum("est").alias("parts"), F.sum("var").alias("parts_var"))
    up = product.select("date", "product", "est", "var").join(sums, ["date", "product"]).select(
        "date", "product", "parts", "parts_var", _blend(F.col("est"), F.col("var"), F.col("parts"), F.col("parts_var")).alias("mid"),
        (F.col("var") * F.col("parts_var") / (F.col("var") + F.col("parts_var"))).alias("mid_var"))
    top = up.groupBy("date").agg(F.sum("mid").alias("mids"), F.sum("mid_var").alias("mids_var"))
    top = total.select("date", "est", "var").join(top, "date").select(
        "date", "mids", "mids_var", _blend(F.col("est"), F.col("var"), F.col("mids"), F.col("mids_var")).alias("whole"))

    # And back: each part takes its share of the difference, the larger the less sure it is.
    down = up.join(top, "date").select("date", "product", "parts", "parts_var", (
        F.col("mid") + (F.col("whole") - F.col("mids")) * F.col("mid_var") / F.col("mids_var")).alias("agreed"))
    leaf = leaf.join(down, ["date", "product"]).withColumn(
        "agreed", F.col("est") + (F.col("agreed") - F.col("parts")) * F.col("var") / F.col("parts_var"))
    product = product.join(down.select("date", "product", "agreed"), ["date", "product"])
    total = total.join(top.select("date", F.col("whole").alias("agreed")), "date")
    moved = leaf.select(*base.columns, "agreed").unionByName(product.select(*base.columns, "agreed")).unionByName(
        total.select(*base.columns, "agreed"))
    money = lambda c: F.bround(F.col("agreed") + F.col(c) - F.col("est"), 2).alias(c)
    return moved.select("date", "level", "product", "region", F.bround("agreed", 2).alias("forecasted_revenue"),
                        money("lower_bound"), money("upper_bound"))


def reconciled_forecast(silver: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Revenue of the ``periods`` months after silver's last one, by product and region, by product and in total.

    All series cover silver's whole history, months without sales as zero, so each has an
    estimate however few sales it had.
    """
    series = at_all_levels(filled_series(silver))
    last = F.lit(series.agg(F.max("ds")).first()[0]).cast("date")
    rows = additive_forecast(series, ["level", "product", "region"], periods, least=1).where(F.col("date") > last)
    ensure_checkpoint_dir(silver.sparkSession)
    return reconcile(rows.checkpoint())
