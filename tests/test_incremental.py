"""Recovered dates, record versions, the refreshed mart, reconciled forecasts and the load test run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.operators import cleaning, forecast, history, marts, reconcile, recovery
from rxcast.plans import mart_refresh
from rxcast.plans import queries as q
from tests.helpers import T0, sale, sales_df

AS_OF = dt.date(2025, 1, 1)
DAY = dt.timedelta(days=1)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.mark.parametrize("text, day", [
    ("2023-1-5", "2023-01-05"), (" 2023-01-05", "2023-01-05"), ("2023-01-05 ", "2023-01-05"), ("2023-01-05 23:59:59", "2023-01-05"),
    ("12/31/2023", "2023-12-31"), ("31/12/2023", None), ("2023-02-30", None), ("2023-1-32", None), ("2023-01-05 24:00:00", None),
    ("2023-01-05  10:00:00", None), ("2023-1-5 10:00:00", None), ("1/5/2023", None), ("23-01-05", None), ("soon", None), ("", None),
    ("\t2023-01-05", None), ("2023-01-05\n", None)])
def test_readable_dates(spark, text, day):
    found = spark.createDataFrame([(text,)], "t string").select(recovery.readable_date(F.col("t"))).first()[0]
    assert found == (day and dt.date.fromisoformat(day))


def test_only_records_unknown_to_cleaning_are_recovered(spark):
    sales = sales_df(
        spark, sale(record_id="a", sale_date="2023-1-5"), sale(record_id="a", sale_date="01/06/2023", received_at=T0 - DAY),
        sale(record_id="known", sale_date="2023-1-5"), sale(record_id="known", revenue=-1.0, received_at=T0 + DAY),
        sale(record_id="b", sale_date="2023-1-5", category=""), sale(record_id="c", sale_date="2023-1-5", revenue=-2.0),
        sale(record_id="d", sale_date="2030-1-5"), sale(record_id="e", sale_date="2023-02-30"), sale(record_id=None, sale_date="2023-1-5"))
    found = recovery.recover_misdated_sales(sales, as_of=AS_OF)
    assert found.columns == schemas.SILVER_COLUMNS + ["raw_sale_date"]
    assert rows(found, "record_id", "sale_date", "raw_sale_date") == [("a", dt.date(2023, 1, 6), "01/06/2023")]


def test_versions_of_a_record(spark):
    times = [T0 + i * DAY for i in range(6)]
    sales = sales_df(
        spark, sale(revenue=1.0, received_at=times[0]), sale(revenue=1.0, received_at=times[1], source_file="again.csv"),
        sale(revenue=float("nan"), received_at=times[2]), sale(revenue=float("nan"), region=None, received_at=times[3]),
        sale(revenue=float("nan"), region=None, received_at=times[4]), sale(revenue=1.0, received_at=times[5]),
        sale(revenue=7.0, received_at=times[5], source_file="a.csv"), sale(record_id=None),
        sale(record_id="z", revenue=0.0), sale(record_id="z", revenue=-0.0, received_at=times[1]))
    found = history.record_history(sales)
    plain = [t.replace(tzinfo=None) for t in times]
    assert rows(found.where("record_id != 'z'"), "version_no", "valid_from", "valid_to", "is_current") == [
        (1, plain[0], plain[2], False), (2, plain[2], plain[3], False), (3, plain[3], plain[5], False), (4, plain[5], None, True)]
    assert rows(found.where("is_current"), "record_id", "revenue") == [("c41f-77", 1.0), ("z", 0.0)]
    assert history.valid_at(found, times[3] + DAY / 2).where("record_id != 'z'").first().version_no == 3
    assert history.valid_at(found, T0 - DAY).count() == 0


def test_a_refreshed_mart_is_the_full_mart(spark, sf001, tmp_dir):
    sales = q.sales(spark, sf001)
    for before in ("2024-03-01", "2025-01-01"):
        landed = F.col("received_at") < F.lit(before).cast("timestamp")
        base = f"{tmp_dir}/{before}"
        first = mart_refresh.refresh_product_mart(spark, sales.where(landed), base, as_of=AS_OF)
        published = mart_refresh.read_product_mart(spark, base)
        assert {r.change for r in first.collect()} == {"added"} and first.count() == published.count()
        listed = mart_refresh.refresh_product_mart(spark, sales.where(~landed), base, as_of=AS_OF)
        full = marts.product_monthly_mart(cleaning.silver_clean(sales, as_of=AS_OF))
        assert rows(mart_refresh.read_product_mart(spark, base)) == rows(full)
        put_in = published.join(listed, marts.PRODUCT_KEYS, "left_anti").union(listed.select(*published.columns))
        assert rows(put_in) == rows(full)
        assert mart_refresh.refresh_product_mart(spark, sales.where("false"), base, as_of=AS_OF).count() == 0


def test_a_failed_refresh_can_be_repeated(spark, tmp_dir):
    refresh = lambda *sales: mart_refresh.refresh_product_mart(spark, sales_df(spark, *sales), tmp_dir, as_of=AS_OF)
    refresh(sale())
    broken = sales_df(spark, sale(record_id="n")).withColumn("units_sold", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception):
        mart_refresh.refresh_product_mart(spark, broken, tmp_dir, as_of=AS_OF)
    assert [r.record_count for r in refresh(sale(record_id="n"), sale(revenue=5.0)).collect()] == [2]


def silver_of(spark, amounts):
    """Silver rows with the given revenue per (product, region, month number from 2023-01)."""
    made = [(p, r, dt.date(2023 + m // 12, m % 12 + 1, 1), 2023 + m // 12, m % 12 + 1, float(y)) for (p, r, m), y in amounts.items()]
    return spark.createDataFrame(made, "product string, region string, sale_date date, sale_year int, sale_month int, revenue double")


def test_levels_add_up_and_follow_the_trend(spark):
    amounts = {("A", r, m): 1000 * (i + 1) + 40 * m for i, r in enumerate("XYZ") for m in range(24)}
    amounts |= {("B", "X", m): 5000 - 100 * m for m in range(24)} | {("C", "X", 3): 70}
    found = reconcile.reconciled_forecast(silver_of(spark, amounts)).toPandas()
    assert len(found) == 6 * (5 + 3 + 1) and found[["forecasted_revenue", "lower_bound", "upper_bound"]].notna().all().all()
    assert (found.lower_bound <= found.forecasted_revenue).all() and (found.forecasted_revenue <= found.upper_bound).all()
    by = {level: found[found.level == level] for level in reconcile.LEVELS}
    parts = by["product_region"].groupby(["date", "product"]).forecasted_revenue.sum()
    whole = by["product"].set_index(["date", "product"]).forecasted_revenue
    assert (parts - whole).abs().max() <= 0.04
    assert (by["product"].groupby("date").forecasted_revenue.sum() - by["total"].set_index("date").forecasted_revenue).abs().max() <= 0.04
    last = whole.loc[dt.date(2025, 6, 1)]
    assert last["A"] == pytest.approx(6000 + 3 * 40 * 29, rel=0.05) and last["B"] == pytest.approx(5000 - 100 * 29, rel=0.1)


def test_one_month_of_history_has_a_forecast(spark):
    found = reconcile.reconciled_forecast(silver_of(spark, {("A", "X", 0): 100, ("A", "Y", 0): 50}))
    assert found.count() == 6 * 4 and found.where("forecasted_revenue is null").count() == 0


def test_the_fit_finds_one_bend_and_widens_with_time():
    import numpy as np

    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(42)]
    days = np.array([d.toordinal() - dt.date(1970, 1, 1).toordinal() for d in months], float)
    t = np.arange(36)
    y = 1000 + 10 * t + 60 * np.maximum(0, t - 16) + np.random.default_rng(3).normal(0, 8, 36)
    model = forecast.AdditiveModel().fit(days[:36], y)
    near = [abs(size) for day, size in model.slope_changes() if abs(day - days[16]) < 50]
    assert sum(near) > 0.8 * sum(abs(size) for _, size in model.slope_changes())
    low, high = model.predict(days)[1:]
    width = (high - low)[36:]
    assert (np.diff(width) > 0).all() and width[-1] > 1.5 * width[0]


def test_intervals_cover_held_out_months(spark, sf001):
    series = forecast.revenue_series(q.silver(spark, sf001), ["product"])
    assert 0.88 < forecast.backtest(series).agg(F.avg("coverage")).first()[0] <= 1.0
