"""Monthly marts, window columns and the reports built on silver."""

import datetime as dt

from pyspark.sql import functions as F

from rxcast.operators import cleaning, marts, reports
from tests.helpers import sale, sales_df

AS_OF = dt.date(2025, 1, 1)


def silver(spark, *rows):
    return cleaning.silver_clean(sales_df(spark, *rows), as_of=AS_OF)


def test_mean_unit_price_is_unweighted(spark):
    s = silver(spark, sale(record_id="a", revenue=100.0, units_sold=1), sale(record_id="b", revenue=100.0, units_sold=4))
    assert marts.product_monthly_mart(s).first().avg_unit_price == 62.5
    assert marts.team_monthly_mart(s).first().avg_unit_price == 62.5


def test_mean_rounds_half_up_exactly(spark):
    # Prices 0.01 and 0.02 average to 0.015, which rounds up.
    s = silver(spark, sale(record_id="a", revenue=0.01, units_sold=1), sale(record_id="b", revenue=0.02, units_sold=1))
    assert marts.team_monthly_mart(s).first().avg_unit_price == 0.02


def test_rank_ties_leave_gaps(spark):
    s = silver(spark, sale(record_id="a", product="A", revenue=300.0), sale(record_id="b", product="B", revenue=300.0),
               sale(record_id="c", product="C", category="OTHER", revenue=100.0))
    ranks = {r.product: r.revenue_rank for r in marts.product_monthly_mart(s).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_previous_row_not_calendar_month(spark):
    s = silver(spark, sale(record_id="a", sale_date="2023-01-10", revenue=100.0),
               sale(record_id="b", sale_date="2023-03-10", revenue=150.0))
    march = marts.product_monthly_mart(s).where("sale_month = 3").first()
    assert (march.prev_revenue, march.revenue_change) == (100.0, 50.0)


def test_change_null_when_previous_rounds_to_zero(spark):
    s = silver(spark, sale(record_id="a", sale_date="2023-01-10", revenue=0.004),
               sale(record_id="b", sale_date="2023-02-10", revenue=10.0))
    feb = marts.product_monthly_mart(s).where("sale_month = 2").first()
    assert feb.prev_revenue == 0.0 and feb.revenue_change is None


def test_revenue_sum_is_exact(spark):
    s = silver(spark, *[sale(record_id=f"r{i}", revenue=0.1) for i in range(3)])
    assert marts.product_monthly_mart(s).first().total_revenue == 0.3


def test_marts_account_for_every_row(spark):
    rows = [sale(record_id=f"r{i}", product=f"P{i % 3}", sales_team=["A", "B"][i % 2], units_sold=i + 1,
                 revenue=10.0 + i, sale_date=f"2023-0{1 + i % 4}-05") for i in range(40)]
    s = silver(spark, *rows)
    rec = reports.mart_reconciliation(s, marts.product_monthly_mart(s), marts.team_monthly_mart(s))
    assert all(r.balanced for r in rec.collect())


def test_top_accounts_keep_ties(spark):
    rows = [sale(record_id=f"r{i}", account_id=f"ACC{i}", revenue=100.0 if i < 12 else 50.0) for i in range(14)]
    top = reports.top_accounts_per_product(silver(spark, *rows))
    assert top.count() == 12 and top.agg(F.max("account_rank")).first()[0] == 1


def test_rolling_counts_empty_months_as_zero(spark):
    s = silver(spark, sale(record_id="a", sale_date="2023-01-05", revenue=10.0),
               sale(record_id="b", sale_date="2023-04-05", revenue=5.0))
    rows = reports.product_rolling_revenue(s).orderBy("month_start").collect()
    assert [r.month_revenue for r in rows] == [10.0, 0.0, 0.0, 5.0]
    assert [r.rolling_3m_revenue for r in rows] == [10.0, 10.0, 10.0, 5.0]
    assert [r.months_with_sales for r in rows] == [1, 1, 1, 1]


def test_new_accounts_sum_to_distinct_accounts(spark):
    rows = [sale(record_id=f"r{i}", account_id=f"ACC{i % 5}", sale_date=f"2023-0{1 + i % 6}-03") for i in range(30)]
    out = reports.new_accounts_per_month(silver(spark, *rows))
    assert out.agg(F.sum("new_accounts")).first()[0] == 5


def test_missing_months_inside_series(spark):
    s = silver(spark, sale(record_id="a", sale_date="2023-01-05"), sale(record_id="b", sale_date="2023-04-05"))
    gaps = [r.month_start for r in reports.series_missing_months(marts.product_monthly_mart(s)).collect()]
    assert sorted(gaps) == [dt.date(2023, 2, 1), dt.date(2023, 3, 1)]


def test_share_exact_and_rounded(spark):
    s = silver(spark, sale(record_id="a", product="A", revenue=1.0), sale(record_id="b", product="B", revenue=2.0))
    shares = {r.product: r.share for r in reports.product_revenue_share(s).collect()}
    assert shares == {"A": 0.3333, "B": 0.6667}


def test_yoy_needs_same_month_last_year(spark):
    s = silver(spark, sale(record_id="a", sale_date="2023-03-05", revenue=100.0),
               sale(record_id="b", sale_date="2024-03-05", revenue=110.0),
               sale(record_id="c", sale_date="2024-04-05", revenue=120.0))
    rows = {(r.sale_year, r.sale_month): (r.prior_year_revenue, r.yoy_change) for r in reports.product_yoy_change(s).collect()}
    assert rows[(2024, 3)] == (100.0, 10.0) and rows[(2024, 4)] == (None, None)


def test_profile_counts(spark):
    df = sales_df(spark, sale(product=" \t"), sale(product=None, revenue=float("nan")), sale())
    prof = {r.column_name: r for r in reports.raw_column_profile(df).collect()}
    assert len(prof) == 15
    assert (prof["product"].nulls, prof["product"].blanks) == (1, 1)
    assert prof["revenue"].nans == 1 and prof["record_id"].distinct_approx == 1


def test_duplicate_report_versions(spark):
    df = sales_df(spark, sale(), sale(), sale(revenue=float("nan")), sale(revenue=float("nan"), source_file="b.csv"),
                  sale(record_id="solo"))
    r = reports.duplicate_record_report(df).collect()
    assert len(r) == 1 and (r[0].copies, r[0].versions, r[0].files, r[0].conflicting) == (4, 2, 2, True)


def test_spread_rank_equals_window_rank(spark):
    rows = [(y, m, f"r{i}", float((i * 37) % 11)) for y in (2023, 2024) for m in range(1, 4) for i in range(60)]
    df = spark.createDataFrame(rows, "sale_year int, sale_month int, rep_id string, total_revenue double")
    want = {(r.sale_year, r.sale_month, r.rep_id): r.rk
            for r in marts.rank_in_period(df, ["sale_year", "sale_month"], name="rk").collect()}
    for parts in (1, 3, 7, 16):
        got = {(r.sale_year, r.sale_month, r.rep_id): r.rk
               for r in marts.spread_rank(df, ["sale_year", "sale_month"], "total_revenue", "rk", parts).collect()}
        assert got == want
