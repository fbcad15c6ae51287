"""Physical plans: pushdown, pruning, map-side limits and no Python in the batch path."""

import os

from rxcast.plans import queries as q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_reads_pushes_filters_and_limits_map_side(spark, sf001):
    p = plan(q.silver_clean(spark, sf001))
    assert "PushedFilters: [IsNotNull(record_id)" in p
    assert "WindowGroupLimit" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(q.late_arrivals_by_month(spark, sf001))
    scan = [l for l in p.splitlines() if "FileScan parquet" in l][0]
    read = scan.split("ReadSchema: ")[1]
    assert read.startswith("struct<sale_date:string,revenue:double,received_at:timestamp>")


def test_top_k_uses_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(q.top_accounts_per_product(spark, sf001))


def test_marts_have_no_python_workers(spark, sf001):
    for fn in (q.product_monthly_mart, q.team_monthly_mart, q.rep_monthly_revenue, q.seasonal_linear_forecast):
        p = plan(fn(spark, sf001))
        assert "BatchEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_forecast_is_one_grouped_job(spark, sf001):
    p = plan(q.product_revenue_forecast(spark, sf001))
    assert p.count("FlatMapGroupsInPandas") == 1


def test_data_dir_is_set(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))


def test_scale_settings():
    from rxcast.session import scale_settings

    s = scale_settings(100 * 2**40)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "1"


def _static_plan(spark, df):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_correction_impact_ranks_once(spark, sf001):
    p = _static_plan(spark, q.correction_impact_by_month(spark, sf001))
    assert p.count("hashpartitioning(record_id") == 1 and p.count("FileScan parquet") == 1


def test_forecast_fits_are_spread_by_key(spark, sf001):
    p = plan(q.product_region_forecast(spark, sf001))
    assert "REPARTITION_BY_NUM" in p and p.count("FlatMapGroupsInPandas") == 1


def test_mart_reconciliation_computes_silver_once(spark, sf001):
    p = _static_plan(spark, q.mart_reconciliation(spark, sf001))
    assert p.count("FileScan parquet") == 1 and "ReusedExchange" in p
