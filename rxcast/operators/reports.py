"""Reports over silver and the marts: shares, running totals, top-k, data quality.

Every report aggregates before it shuffles; windows run on aggregated rows, and
top-k filters on ``rank()`` let Spark cut each group to k rows map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.functions import exact_money, month_start, percent_change, ratio_half_up, strict_date, utc_date

# Small reference tables are broadcast only below this many rows.
BROADCAST_ROW_LIMIT = 100_000


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a reference table after checking that it is small; else leave it to the planner."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def _money_sum(col: str = "revenue"):
    return F.sum(exact_money(col))


def _round_money(c):
    return F.round(c, 2).cast("double")


def approx_distinct_accounts(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per product and month (HyperLogLog++)."""
    keys = ["sale_year", "sale_month", "product"]
    return silver.groupBy(*keys).agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts_approx")
    ).select(*keys, "accounts_approx")


def approx_unit_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the unit price per product."""
    q = F.percentile_approx("avg_unit_price", [0.5, 0.9], accuracy)
    out = silver.groupBy("product").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return out.select("product", "row_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def catalog_mismatches(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver (product, category) pairs missing from the catalog or under another category."""
    pairs = silver.groupBy("product", "category").agg(
        F.count(F.lit(1)).alias("row_count"), _money_sum().alias("_rev"))
    cat = maybe_broadcast(catalog.select("product", F.col("category").alias("_cat_category")))
    joined = pairs.join(cat, "product", "left")
    issue = (F.when(F.col("_cat_category").isNull(), F.lit("unknown_product"))
             .when(F.col("category") != F.col("_cat_category"), F.lit("wrong_category")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("product", "category", "issue", "row_count", _round_money(F.col("_rev")).alias("revenue")))


def domain_violations(silver: DataFrame, domains: DataFrame) -> DataFrame:
    """Rows whose subject area, team, region or zip code is outside the allowed lists."""
    names = ["subject_area", "sales_team", "region", "zip_code"]
    per_combo = silver.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    stacked = per_combo.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("domain"), F.col(n).alias("value")) for n in names])).alias("_d"),
        "_n",
    ).select("_d.domain", "_d.value", "_n").where(F.col("value").isNotNull())
    counts = stacked.groupBy("domain", "value").agg(F.sum("_n").cast("long").alias("row_count"))
    allowed = maybe_broadcast(domains.select("domain", "value").distinct())
    return counts.join(allowed, ["domain", "value"], "left_anti").select("domain", "value", "row_count")


def duplicate_record_report(sales: DataFrame) -> DataFrame:
    """Per record id delivered more than once: copies, distinct versions and files, first/last landing."""
    fields = []
    for name in schemas.RAW_COLUMNS:
        c = F.col(name)
        if name in ("sales_amount", "revenue"):
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c)
        fields.append(c.alias(name))
    per_version = sales.where(F.col("record_id").isNotNull()).groupBy(
        "record_id", F.struct(*fields).alias("_version"), "source_file"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    out = per_version.groupBy("record_id").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count_distinct("_version").alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    ).where(F.col("copies") > 1)
    return out.select("record_id", "copies", "versions", "files", "first_received", "last_received",
                      (F.col("versions") > 1).alias("conflicting"))


def late_arrivals_by_month(sales: DataFrame) -> DataFrame:
    """Rows and revenue per sale month that landed after the month closed (UTC)."""
    d = strict_date("sale_date")
    rows = sales.select(d.alias("_d"), "revenue", "received_at").where(F.col("_d").isNotNull())
    late = utc_date("received_at") > F.last_day("_d")
    rev = F.when(late & ~F.isnan("revenue"), exact_money("revenue"))
    out = rows.groupBy(F.year("_d").alias("sale_year"), F.month("_d").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("row_total"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.sum(rev).alias("_rev"),
    )
    return out.select(
        "sale_year", "sale_month", "row_total", "late_rows",
        F.coalesce(_round_money(F.col("_rev")), F.lit(0.0)).alias("late_revenue"),
        (F.col("late_rows") / F.col("row_total")).alias("late_share"),
    )


def mart_reconciliation(silver: DataFrame, product_mart: DataFrame, team_mart: DataFrame) -> DataFrame:
    """Per category: silver rows and units against both marts' totals."""
    s = silver.groupBy("category").agg(F.count(F.lit(1)).alias("silver_rows"),
                                       F.sum("units_sold").cast("long").alias("silver_units"))
    p = product_mart.groupBy("category").agg(F.sum("record_count").cast("long").alias("product_rows"),
                                             F.sum("total_units").cast("long").alias("product_units"))
    t = team_mart.groupBy("category").agg(F.sum("record_count").cast("long").alias("team_rows"),
                                          F.sum("total_units").cast("long").alias("team_units"))
    j = s.join(p, "category", "full").join(t, "category", "full")
    balanced = (
        F.col("silver_rows").eqNullSafe(F.col("product_rows")) & F.col("silver_rows").eqNullSafe(F.col("team_rows"))
        & F.col("silver_units").eqNullSafe(F.col("product_units")) & F.col("silver_units").eqNullSafe(F.col("team_units"))
    )
    return j.select("category", "silver_rows", "silver_units", "product_rows", "product_units",
                    "team_rows", "team_units", balanced.alias("balanced"))


def new_accounts_per_month(silver: DataFrame) -> DataFrame:
    """Active and first-time accounts per product and month."""
    pa = (silver.where(F.col("account_id").isNotNull())
          .select("product", "account_id", "sale_year", "sale_month").distinct())
    idx = F.col("sale_year") * 12 + F.col("sale_month")
    first = F.min(idx).over(Window.partitionBy("product", "account_id"))
    flagged = pa.withColumn("_new", idx == first)
    return flagged.groupBy("product", "sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count(F.when(F.col("_new"), 1)).alias("new_accounts"),
    )


def product_category_conflicts(silver: DataFrame) -> DataFrame:
    """Products filed under more than one category, with rows, revenue and share per category."""
    pairs = silver.groupBy("product", "category").agg(
        F.count(F.lit(1)).alias("row_count"), _money_sum().alias("_rev"))
    w = Window.partitionBy("product")
    with_stats = pairs.withColumns({"_cats": F.count(F.lit(1)).over(w), "_rows": F.sum("row_count").over(w)})
    return with_stats.where(F.col("_cats") >= 2).select(
        "product", "category", "row_count", _round_money(F.col("_rev")).alias("revenue"),
        (F.col("row_count") / F.col("_rows")).alias("share"),
    )


def product_revenue_share(silver: DataFrame) -> DataFrame:
    """Each product's share of its category's revenue per month (exact ratio, 4 places)."""
    keys = ["sale_year", "sale_month", "category", "product"]
    per = silver.groupBy(*keys).agg(_money_sum().alias("_rev"))
    cat = F.sum("_rev").over(Window.partitionBy("sale_year", "sale_month", "category"))
    with_cat = per.withColumn("_cat", cat)
    return with_cat.select(
        *keys,
        _round_money(F.col("_rev")).alias("product_revenue"),
        _round_money(F.col("_cat")).alias("category_revenue"),
        ratio_half_up(F.col("_rev"), F.col("_cat"), 4).alias("share"),
    )


def _product_months(silver: DataFrame) -> DataFrame:
    return silver.groupBy("product", "sale_year", "sale_month").agg(_money_sum().alias("_rev"),
                                                                    F.count(F.lit(1)).alias("_rows"))


def product_rolling_revenue(silver: DataFrame) -> DataFrame:
    """Monthly revenue per product with a trailing three-calendar-month total; empty months are zero."""
    per = _product_months(silver).withColumn("month_start", month_start("sale_year", "sale_month"))
    span = per.groupBy("product").agg(F.min("month_start").alias("_lo"), F.max("month_start").alias("_hi"))
    months = span.select(
        "product",
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month_start"),
    )
    filled = months.join(per.select("product", "month_start", "_rev"), ["product", "month_start"], "left")
    w = Window.partitionBy("product").orderBy("month_start").rowsBetween(-2, 0)
    rolled = filled.withColumns({
        "_roll": F.sum("_rev").over(w),
        "months_with_sales": F.count("_rev").over(w).cast("int"),
    })
    return rolled.select(
        "product", "month_start",
        F.coalesce(_round_money(F.col("_rev")), F.lit(0.0)).alias("month_revenue"),
        F.coalesce(_round_money(F.col("_roll")), F.lit(0.0)).alias("rolling_3m_revenue"),
        "months_with_sales",
    )


def product_yoy_change(silver: DataFrame) -> DataFrame:
    """Monthly revenue per product against the same month a year earlier."""
    per = _product_months(silver).withColumn("total_revenue", _round_money(F.col("_rev")))
    w = Window.partitionBy("product", "sale_month").orderBy("sale_year")
    lagged = per.withColumns({"_py": F.lag("sale_year").over(w), "_prev": F.lag("total_revenue").over(w)})
    prior = F.when(F.col("_py") == F.col("sale_year") - 1, F.col("_prev"))
    out = lagged.withColumn("prior_year_revenue", prior)
    return out.select("product", "sale_year", "sale_month", "total_revenue", "prior_year_revenue",
                      percent_change("total_revenue", "prior_year_revenue").alias("yoy_change"))


def product_ytd_revenue(silver: DataFrame) -> DataFrame:
    """Monthly revenue per product and its running year-to-date total."""
    per = _product_months(silver)
    w = (Window.partitionBy("product", "sale_year").orderBy("sale_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("product", "sale_year", "sale_month",
                      _round_money(F.col("_rev")).alias("month_revenue"),
                      _round_money(F.sum("_rev").over(w)).alias("ytd_revenue"))


def raw_column_profile(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Nulls, blank text, NaN and approximate distinct values for every column, in one scan.

    Each row is unpivoted into one ``(column, value-as-text, flags)`` entry per column and
    aggregated by column name: partial aggregation keeps one small sketch per column and
    task, so the shuffle is tiny and the work is spread evenly over the scan's tasks.
    """
    kinds = {f.name: f.dataType.simpleString() for f in sales.schema.fields}
    entries = []
    for name in sales.columns:
        c = F.col(name)
        blank = c.rlike("^[ \t\r\n]*$") if kinds[name] == "string" else F.lit(False)
        nan = F.isnan(c) if kinds[name] in ("double", "float") else F.lit(False)
        entries.append(F.struct(
            F.lit(name).alias("column_name"), c.cast("string").alias("v"), c.isNull().alias("is_null"),
            F.coalesce(blank, F.lit(False)).alias("is_blank"), F.coalesce(nan, F.lit(False)).alias("is_nan")))
    pairs = sales.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    out = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_total"),
        F.count(F.when(F.col("is_null"), 1)).alias("nulls"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blanks"),
        F.count(F.when(F.col("is_nan"), 1)).alias("nans"),
        F.approx_count_distinct("v", rsd).alias("distinct_approx"),
    )
    return out.select("column_name", "row_total", "nulls", "blanks", "nans", "distinct_approx")


def top_accounts_per_product(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with most revenue per product, ties included."""
    per = (silver.where(F.col("account_id").isNotNull())
           .groupBy("product", "account_id")
           .agg(_money_sum().alias("_rev"), F.count(F.lit(1)).alias("row_count"))
           .withColumn("revenue", _round_money(F.col("_rev"))))
    w = Window.partitionBy("product").orderBy(F.col("revenue").desc())
    ranked = per.withColumn("account_rank", F.rank().over(w)).where(F.col("account_rank") <= k)
    return ranked.select("product", "account_id", "revenue", "row_count", "account_rank")


def top_products_per_month(product_mart: DataFrame, k: int = 3) -> DataFrame:
    """Product mart rows ranked in the top k of their month, ties included."""
    return product_mart.where(F.col("revenue_rank") <= k).select(
        "sale_year", "sale_month", "revenue_rank", "category", "product", "subject_area", "total_revenue")


def series_missing_months(product_mart: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each product and subject-area series."""
    present = (product_mart.select("product", "subject_area",
                                   month_start("sale_year", "sale_month").alias("month_start"))
               .distinct())
    span = present.groupBy("product", "subject_area").agg(F.min("month_start").alias("_lo"),
                                                          F.max("month_start").alias("_hi"))
    every = span.select("product", "subject_area",
                        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month_start"))
    return every.join(present, ["product", "subject_area", "month_start"], "left_anti")


def mart_first_rows(product_mart: DataFrame, n: int = 5) -> DataFrame:
    """The first n product mart rows in reporting order, numbered from 1."""
    order = ["sale_year", "sale_month", "product", "category", "subject_area"]
    first = product_mart.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.select(pos.alias("position"), *product_mart.columns)


def sort_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending global sort, for outputs whose consumers read rows in order."""
    return df.orderBy(*cols)


def stack(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_rows(df: DataFrame, keys: list[str], order_col: str, n: int) -> DataFrame:
    """The n rows with the latest ``order_col`` per key (all rows if fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def correction_impact_tagged(tagged: DataFrame) -> DataFrame:
    """Per month and product: rows and revenue of both views of a ``view``-tagged silver.

    One aggregate covers both views, so neither view is computed twice and no join is
    needed; months present in only one view get zeros for the other.
    """
    keys = ["sale_year", "sale_month", "product"]
    is_first, is_latest = F.col("view") == "first", F.col("view") == "latest"
    zero = F.lit(0).cast("decimal(28,4)")
    out = tagged.groupBy(*keys).agg(
        F.count(F.when(is_first, 1)).alias("first_records"),
        F.count(F.when(is_latest, 1)).alias("latest_records"),
        F.coalesce(F.sum(F.when(is_first, exact_money("revenue"))), zero).alias("_f"),
        F.coalesce(F.sum(F.when(is_latest, exact_money("revenue"))), zero).alias("_l"),
    )
    return out.select(*keys, "first_records", "latest_records",
                      _round_money(F.col("_f")).alias("first_revenue"),
                      _round_money(F.col("_l")).alias("latest_revenue"),
                      _round_money(F.col("_l") - F.col("_f")).alias("revenue_delta"))


def correction_impact(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Per month and product: rows and revenue in first-delivered against latest silver."""
    keys = ["sale_year", "sale_month", "product"]
    f = first.groupBy(*keys).agg(F.count(F.lit(1)).alias("first_records"), _money_sum().alias("_f"))
    lt = latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("latest_records"), _money_sum().alias("_l"))
    j = f.join(lt, keys, "full")
    zero = F.lit(0).cast("decimal(28,4)")
    fr, lr = F.coalesce(F.col("_f"), zero), F.coalesce(F.col("_l"), zero)
    return j.select(
        *keys,
        F.coalesce(F.col("first_records"), F.lit(0)).cast("long").alias("first_records"),
        F.coalesce(F.col("latest_records"), F.lit(0)).cast("long").alias("latest_records"),
        _round_money(fr).alias("first_revenue"),
        _round_money(lr).alias("latest_revenue"),
        _round_money(lr - fr).alias("revenue_delta"),
    )


def account_concentration(silver: DataFrame, tops: tuple[int, ...] = (1, 10)) -> DataFrame:
    """Per month: total revenue and the share held by the largest accounts.

    Accounts are aggregated per month first (partial aggregation absorbs the very large
    account), then a ``row_number() <= max(tops)`` filter keeps only the leaders of each
    month, which Spark limits map-side before the shuffle.
    """
    per = (silver.where(F.col("account_id").isNotNull())
           .groupBy("sale_year", "sale_month", "account_id").agg(_money_sum().alias("_rev")))
    month_total = silver.groupBy("sale_year", "sale_month").agg(_money_sum().alias("_total"),
                                                                 F.count_distinct("account_id").alias("accounts"))
    w = Window.partitionBy("sale_year", "sale_month").orderBy(F.col("_rev").desc(), F.col("account_id"))
    leaders = per.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= max(tops))
    sums = leaders.groupBy("sale_year", "sale_month").agg(
        *[F.sum(F.when(F.col("_pos") <= k, F.col("_rev"))).alias(f"_top{k}") for k in tops])
    j = month_total.join(sums, ["sale_year", "sale_month"], "left")
    cols = [F.col("sale_year"), F.col("sale_month"), F.col("accounts"), _round_money(F.col("_total")).alias("total_revenue")]
    cols += [ratio_half_up(F.coalesce(F.col(f"_top{k}"), F.lit(0).cast("decimal(28,4)")), F.col("_total"), 4)
             .alias(f"top{k}_share") for k in tops]
    return j.select(*cols)


def account_cohort_retention(silver: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: accounts that still buy, and their revenue.

    Rows without an account are left out. Months in which nobody of a cohort bought are
    listed too, up to the latest sale month of any account.
    """
    bought = silver.where(F.col("account_id").isNotNull())
    month = F.trunc("sale_date", "month")
    active = bought.groupBy("account_id", month.alias("month")).agg(F.sum(exact_money("revenue")).alias("money"))
    first = active.groupBy("account_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    seen = active.join(first, "account_id").groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("money").alias("money"))
    # One row per cohort: every account is active in its first month.
    every = Window.partitionBy(F.lit(1))
    last = F.max(F.add_months("cohort_month", F.col("latest"))).over(every)
    cohorts = seen.groupBy("cohort_month").agg(
        F.max("months_since").alias("latest"),
        F.max(F.when(F.col("months_since") == 0, F.col("active_accounts"))).alias("cohort_accounts"))
    steps = F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))
    grid = cohorts.select("cohort_month", "cohort_accounts", steps.alias("steps"))
    grid = grid.select("cohort_month", "cohort_accounts", F.explode("steps").alias("months_since"))
    found = grid.join(seen, ["cohort_month", "months_since"], "left")
    accounts = F.coalesce("active_accounts", F.lit(0)).cast("long")
    return found.select(
        "cohort_month", "months_since", "cohort_accounts", accounts.alias("active_accounts"),
        (accounts / F.col("cohort_accounts")).alias("retention"),
        F.coalesce(F.round("money", 2).cast("double"), F.lit(0.0)).alias("revenue"))


def feed_correction_share(sales: DataFrame) -> DataFrame:
    """Per delivered file: its rows, those that a later file corrects, and their share.

    A row is corrected if a later delivery of its record in another file differs in any raw
    field. Equal copies within a file are counted once and weighted, so only versions meet.
    """
    fields = F.struct(*schemas.RAW_COLUMNS)
    versions = sales.groupBy("source_file", "received_at", "record_id", fields.alias("fields")).agg(F.count(F.lit(1)).alias("n"))
    later = versions.select(*[F.col(c).alias(f"later_{c}") for c in ("source_file", "received_at", "record_id", "fields")])
    corrects = (
        (F.col("record_id") == F.col("later_record_id")) & (F.col("later_received_at") > F.col("received_at"))
        & (F.col("later_source_file") != F.col("source_file")) & ~F.col("fields").eqNullSafe(F.col("later_fields")))
    corrected = versions.join(later, corrects, "left_semi").groupBy("source_file").agg(F.sum("n").alias("corrected_rows"))
    totals = versions.groupBy("source_file").agg(F.sum("n").alias("row_total"))
    rows = F.coalesce("corrected_rows", F.lit(0)).cast("long")
    return totals.join(corrected, "source_file", "left").select(
        "source_file", "row_total", rows.alias("corrected_rows"), (rows / F.col("row_total")).alias("correction_share"))
