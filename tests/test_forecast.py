"""Series, horizons and both forecasting models."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxcast.operators import forecast


def month(i, start=dt.date(2023, 1, 1)):
    y, m = divmod(start.month - 1 + i, 12)
    return dt.date(start.year + y, m + 1, 1)


def series_df(spark, rows):
    return spark.createDataFrame(rows, "product string, ds date, y double")


def planted(n, level=1000.0, slope=20.0, amp=150.0, noise=10.0, seed=1, key="P"):
    rng = np.random.default_rng(seed)
    return [(key, month(i), float(level + slope * i + amp * math.sin(2 * math.pi * i / 12) + rng.normal(0, noise)))
            for i in range(n)]


def test_horizon_is_own_last_month_plus_six(spark):
    s = series_df(spark, [("A", month(0), 1.0), ("A", month(3), 2.0), ("B", month(0), 1.0)])
    rows = forecast.horizon_dates(s).collect()
    a = sorted(r.date for r in rows if r.product == "A" and r.is_future)
    assert a == [month(i) for i in range(4, 10)]
    assert sum(1 for r in rows if r.product == "B") == 7


def test_linear_matches_least_squares(spark):
    rows = planted(24, noise=30.0)
    out = forecast.seasonal_linear_forecast(series_df(spark, rows)).orderBy("date").collect()
    t = np.arange(24, dtype=float)
    X = np.column_stack([np.eye(12)[[i % 12 for i in range(24)]], t])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    fitted = X @ beta
    assert len(out) == 30
    assert np.allclose([r.forecasted_revenue for r in out[:24]], fitted, atol=0.011)
    assert all(r.lower_bound <= r.forecasted_revenue <= r.upper_bound for r in out)


def test_linear_falls_back_to_a_line(spark):
    rows = [("P", month(i), 10.0 + 2 * i + (0.5 if i % 2 else -0.5)) for i in range(5)]
    out = forecast.seasonal_linear_forecast(series_df(spark, rows)).orderBy("date").collect()
    assert out[5].forecasted_revenue == pytest.approx(20.0, abs=0.6)


def test_short_series_keep_null_estimates(spark):
    rows = [("ONE", month(0), 5.0)] + planted(24, key="LONG")
    for fn in (forecast.seasonal_linear_forecast, forecast.additive_forecast):
        out = fn(series_df(spark, rows))
        one = out.where("product = 'ONE'").collect()
        assert len(one) == 7 and all(r.forecasted_revenue is None for r in one)
        assert out.where("product = 'LONG'").where(F.col("forecasted_revenue").isNull()).count() == 0


def test_additive_follows_trend_and_season(spark):
    out = forecast.additive_forecast(series_df(spark, planted(36, noise=5.0))).orderBy("date").collect()
    future = out[36:]
    truth = [1000.0 + 20.0 * i + 150.0 * math.sin(2 * math.pi * i / 12) for i in range(36, 42)]
    assert np.max(np.abs(np.array([r.forecasted_revenue for r in future]) - truth)) < 120.0
    assert all(r.lower_bound <= r.forecasted_revenue <= r.upper_bound for r in out)


def test_additive_coverage_over_many_series(spark):
    rows = []
    for k in range(60):
        rows += planted(30, level=500 + 10 * k, slope=(k % 7) - 3, amp=50 + k, noise=25.0, seed=k, key=f"S{k}")
    s = series_df(spark, rows)
    scores = forecast.backtest(s).agg(F.avg("coverage").alias("c")).first().c
    assert 0.85 <= scores <= 1.0


def test_estimates_round_half_to_even(spark):
    s = series_df(spark, [("P", month(0), 0.125), ("P", month(1), 0.125), ("P", month(2), 0.125)])
    out = forecast.seasonal_linear_forecast(s).collect()
    assert {r.forecasted_revenue for r in out} == {0.12}


def test_t_quantiles():
    assert forecast.t_quantile_975(1) == pytest.approx(12.706, abs=1e-3)
    assert forecast.t_quantile_975(2) == pytest.approx(4.303, abs=1e-3)
    assert forecast.t_quantile_975(10) == pytest.approx(2.228, abs=5e-3)
    assert forecast.t_quantile_975(1000) == pytest.approx(1.962, abs=2e-3)


def test_series_helpers(spark):
    from rxcast.operators import reports

    s = series_df(spark, [("A", month(1), 1.0), ("A", month(0), 2.0), ("B", month(0), 3.0)])
    assert [r.product for r in forecast.distinct_series(s).orderBy("product").collect()] == ["A", "B"]
    assert forecast.select_series(s, "product", ["A"]).count() == 2
    assert forecast.select_series(s, "product", ["a"]).count() == 0
    ordered = reports.sort_rows(s, ["product", "ds"]).collect()
    assert [(r.product, r.ds) for r in ordered] == [("A", month(0)), ("A", month(1)), ("B", month(0))]
    assert reports.stack([s, s]).count() == 6
