"""Reproducible synthetic raw sales of any size.

Every draw is a hash of ``(seed, row id, field name)`` rather than a random stream, so
the same ``n`` and ``seed`` give identical rows whatever the partitioning or cluster
size. Products, categories and the descriptive domains come from the reference tables
(indexed and broadcast after a size check); the other fields follow fixed ranges:
dates uniform over 2023-01-01..2024-12-31, units 1..100, list price 1,000..50,000, and
revenue = unrounded price x units x uniform(0.8, 1.2), rounded to 2 places.

Export the rows as headered CSV with ``rxcast.sources.csv_files.write_csv``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.operators.reports import maybe_broadcast

START = _dt.date(2023, 1, 1)
END = _dt.date(2024, 12, 31)
DOMAINS = ["subject_area", "sales_team", "zip_code", "region"]
# Generated account ids ACC0001..ACC0200 and rep ids REP100..REP999.
ACCOUNTS = 200
REP_FIRST, REP_LAST = 100, 999

_MASK53 = (1 << 53) - 1


def uniform(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of (seed, id, field)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return F.shiftright(h, 11).bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def pick(seed: int, field: str, size: Column | int) -> Column:
    """A uniform index in [0, size)."""
    size_c = size if isinstance(size, Column) else F.lit(size)
    return F.least(F.floor(uniform(seed, field) * size_c).cast("long"), size_c.cast("long") - 1)


def _uuid(seed: int) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(seed), F.col("id").cast("string"), F.lit("record_id")))
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), F.concat(F.lit("4"), h.substr(14, 3)),
        F.concat(F.lit("a"), h.substr(18, 3)), h.substr(21, 12))


def generate_sales(spark: SparkSession, catalog: DataFrame, domain_values: DataFrame,
                   n: int = 10_000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` clean raw sale rows in the 13 raw columns."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    pairs = catalog.select("product", "category").distinct()
    pairs = pairs.withColumn("_i", F.row_number().over(Window.orderBy("product", "category")) - 1)
    n_pairs = F.max("_i").over(Window.partitionBy()) + 1
    pairs = maybe_broadcast(pairs.withColumn("_size", n_pairs))
    dom = domain_values.select("domain", "value").distinct().where(F.col("domain").isin(DOMAINS))
    dom = dom.withColumn("_i", F.row_number().over(Window.partitionBy("domain").orderBy("value")) - 1)
    dom = dom.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("domain")))
    dom = maybe_broadcast(dom)
    sizes = {r["domain"]: r["_size"] for r in dom.select("domain", "_size").distinct().collect()}
    n_cat = pairs.select("_size").first()[0]

    days = (END - START).days + 1
    price_raw = F.lit(1000.0) + uniform(seed, "sales_amount") * 49000.0
    units = (pick(seed, "units_sold", 100) + 1).cast("int")
    base = rows.select(
        "id",
        _uuid(seed).alias("record_id"),
        F.date_format(F.date_add(F.lit(START), pick(seed, "sale_date", days).cast("int")), "yyyy-MM-dd")
        .alias("sale_date"),
        pick(seed, "product", n_cat).alias("_p"),
        *[pick(seed, d, sizes[d]).alias(f"_{d}") for d in DOMAINS],
        F.format_string("ACC%04d", pick(seed, "account_id", ACCOUNTS) + 1).alias("account_id"),
        units.alias("units_sold"),
        F.round(price_raw, 2).alias("sales_amount"),
        F.round(price_raw * units * (F.lit(0.8) + uniform(seed, "revenue") * 0.4), 2).alias("revenue"),
        F.format_string("REP%d", pick(seed, "rep_id", REP_LAST - REP_FIRST + 1) + REP_FIRST).alias("rep_id"),
    )
    out = base.join(pairs.select(F.col("_i").alias("_p"), "product", "category"), "_p")
    for d in DOMAINS:
        lookup = dom.where(F.col("domain") == d).select(F.col("_i").alias(f"_{d}"), F.col("value").alias(d))
        out = out.join(lookup, f"_{d}")
    return out.select(*schemas.RAW_COLUMNS)
