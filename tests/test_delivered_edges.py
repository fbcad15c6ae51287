"""Delivered files with awkward lines, old timestamps and very large amounts."""

import datetime as dt
import os
import time

import pytest

from rxcast import schemas
from rxcast.functions import money_total
from rxcast.operators import cleaning, forecast, marts, reports
from rxcast.plans import jobs, queries
from rxcast.streaming import bronze_stream, mart_stream, silver_stream
from tests.helpers import T0, sale, sales_df

HEADER = ",".join(schemas.RAW_COLUMNS)
LINE = "r1,2023-01-05,P,C,S,T,02139,ACC00000042,1,2.0,3.0,NY,REP000007"


def feed(spark, *lines):
    rows = [("day one.csv", i, line) for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_date_with_a_line_break_is_malformed(spark):
    out = cleaning.silver_clean(sales_df(spark, sale(sale_date="2023-01-05\n")), as_of=dt.date(2025, 1, 1))
    assert out.count() == 0


@pytest.mark.parametrize("large", [2e14, 1e17])
def test_very_large_totals_count(spark, large):
    df = spark.createDataFrame([(large,), (1.0,)], "revenue double")
    assert df.agg(money_total("revenue")).first()[0] == large + 1.0
    rows = [sale(record_id="a", revenue=large), sale(record_id="b", sale_date="2023-02-01", revenue=large * 1.5)]
    mart = marts.product_monthly_mart(cleaning.silver_clean(sales_df(spark, *rows), as_of=dt.date(2025, 1, 1)))
    assert [r.y for r in forecast.monthly_series(mart).orderBy("ds").collect()] == [large, large * 1.5]
    assert mart.orderBy("sale_month").collect()[1].revenue_change == 50.0


def test_old_files_are_read_by_name(spark, tmp_dir):
    landing, bronze = f"{tmp_dir}/landing", f"{tmp_dir}/bronze"
    os.makedirs(landing)
    for name, age in (("new.csv", 0), ("day one.csv", 30)):
        with open(f"{landing}/{name}", "w") as f:
            f.write(f"{HEADER}\n{LINE}\n")
        stamp = time.time() - age * 86400
        os.utime(f"{landing}/{name}", (stamp, stamp))
        bronze_stream.start_bronze_ingest(spark, landing, bronze, f"{tmp_dir}/checkpoint").awaitTermination()
    assert {r.source_file for r in jobs.read_bronze(spark, bronze).collect()} == {"new.csv", "day one.csv"}


def test_totals_count_once_after_a_replayed_batch(spark, tmp_dir):
    landing, silver, totals = f"{tmp_dir}/landing", f"{tmp_dir}/silver", f"{tmp_dir}/totals"
    sales_df(spark, sale(record_id="a"), sale(record_id="b")).write.parquet(landing)

    def run_silver(checkpoint):
        silver_stream.start_silver_first_wins(spark, landing, silver, checkpoint, as_of=dt.date(2025, 1, 1)).awaitTermination()

    def run_totals():
        mart_stream.start_product_totals(spark, silver, totals, f"{tmp_dir}/totals-checkpoint").awaitTermination()
        return [r.record_count for r in mart_stream.read_totals(spark, totals).collect()]

    run_silver(f"{tmp_dir}/first")
    assert run_totals() == [2]
    # A stop between writing a batch and recording it makes the next start write it again.
    run_silver(f"{tmp_dir}/again")
    assert run_totals() == [2]


def test_failed_runs_are_repeated():
    calls = []

    def job():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("lost")
        return "done"

    assert jobs.run_with_retries(job, wait_seconds=0) == "done" and len(calls) == 3


def test_latest_rows_are_the_last_of_each_series(spark):
    df = spark.createDataFrame([(p, d) for p in "ab" for d in range(5)], "product string, date int")
    got = reports.latest_rows(df, ["product"], "date", 2).select("product", "date").collect()
    assert sorted(map(tuple, got)) == [("a", 3), ("a", 4), ("b", 3), ("b", 4)]


def test_chosen_products_match_the_full_forecast(spark, sf001):
    names = ["ZEPHRALIN", "zephralin", "ZEPHRALIN", "NO SUCH PRODUCT"]
    chosen = queries.chosen_products_forecast(spark, sf001, names).collect()
    full = queries.product_revenue_forecast(spark, sf001).where("product = 'ZEPHRALIN'").collect()
    assert chosen and sorted(map(tuple, chosen)) == sorted(map(tuple, full))
    assert queries.chosen_products_forecast(spark, sf001, []).count() == 0


def test_corrected_rows_per_file(spark):
    later = {"source_file": "b.csv", "received_at": T0 + dt.timedelta(days=1)}
    rows = [sale(record_id="a"), sale(record_id="a"), sale(record_id="a", revenue=1.0, **later), sale(record_id="b"),
            sale(record_id="b", **later), sale(record_id=None), sale(record_id=None, revenue=2.0, **later)]
    got = {r.source_file: (r.row_total, r.corrected_rows) for r in reports.feed_correction_share(sales_df(spark, *rows)).collect()}
    assert got == {"clinics_0120.csv": (4, 2), "b.csv": (3, 0)}


def test_cohorts_list_idle_months(spark):
    rows = [sale(record_id="a", account_id="A", revenue=1.0), sale(record_id="b", account_id="B", revenue=2.0),
            sale(record_id="c", account_id="A", sale_date="2023-03-09", revenue=4.0), sale(record_id="d", account_id=None)]
    silver = cleaning.silver_clean(sales_df(spark, *rows), as_of=dt.date(2025, 1, 1))
    got = [tuple(r)[1:] for r in reports.account_cohort_retention(silver).orderBy("months_since").collect()]
    assert got == [(0, 2, 2, 1.0, 3.0), (1, 2, 0, 0.0, 0.0), (2, 2, 1, 0.5, 4.0)]
