import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from rxcast.operators import cleaning, explain, forecast, product_names
from tests.helpers import sale, sales_df

UTC = dt.timezone.utc


def test_drivers_add_up_and_split_units_from_price(spark):
    day = {2023: "2023-05-02", 2024: "2024-05-02", 2022: "2022-05-02"}
    deals = [("A", 2023, 10, 100.0), ("A", 2024, 20, 300.0), ("OLD", 2023, 3, 10.0), ("NEW", 2024, 3, 7.5), ("GONE", 2022, 1, 1.0),
             ("B", 2023, 3, 10.0), ("B", 2024, 7, 10.01)]
    rows = [sale(record_id=str(i), product=p, sale_date=day[y], units_sold=u, revenue=r) for i, (p, y, u, r) in enumerate(deals)]
    found = explain.revenue_change_drivers(cleaning.silver_clean(sales_df(spark, *rows), as_of="2025-01-01"))
    got = {r["product"]: tuple(r)[2:] for r in found.collect()}
    assert got == {"A": (100.0, 300.0, 100.0, 100.0), "OLD": (10.0, 0.0, -10.0, 0.0), "NEW": (0.0, 7.5, 7.5, 0.0),
                   "B": (10.0, 10.01, 13.33, -13.32)}


def test_unfinished_months_by_definition(spark):
    # (sale month, months until it arrived, revenue), reported at the start of 2023-07.
    sold = [(1, 0, 80.0), (1, 1, 15.0), (1, 4, 5.0), (2, 0, 50.0), (2, 2, 10.0), (4, 0, 70.0), (4, 1, 9.0), (5, 0, 40.0), (6, 0, 33.33), (3, 3, 8.0)]
    rows = [sale(record_id=str(i), product="AB"[i % 2], sale_date=f"2023-{m:02}-11", revenue=r, received_at=dt.datetime(2023, m + age, 20, tzinfo=UTC))
            for i, (m, age, r) in enumerate(sold)]
    # Received before its own sale month: as old as the month's first sales.
    rows.append(sale(record_id="early", product="A", sale_date="2023-05-11", revenue=2.0, received_at=dt.datetime(2023, 4, 30, tzinfo=UTC)))
    sold.append((5, 0, 2.0))

    def growth(a):
        old = [(age, r) for m, age, r in sold if 6 - m > a]
        known = sum(r for age, r in old if age <= a)
        return sum(r for age, r in old if age <= a + 1) / known if known else 1.0

    silver = cleaning.silver_clean(sales_df(spark, *rows), as_of="2023-06-30")
    found = explain.unfinished_month_estimates(silver, "2023-06-30").collect()
    reported = defaultdict(float)
    for row in rows:
        reported[int(row[1][5:7]), row[2]] += row[10]
    assert {(r.sale_month, r["product"]): r.reported_revenue for r in found} == pytest.approx(dict(reported))
    for r in found:
        share = 1 / np.prod([growth(a) for a in range(6 - r.sale_month, 6)])
        assert r.completeness == pytest.approx(share) and 0 < r.completeness <= 1
        assert r.expected_revenue == pytest.approx(r.reported_revenue / share, abs=0.006)
    assert {r.completeness for r in found if r.sale_month == 1} == {1.0}


def test_product_texts_find_the_longest_catalog_name(spark):
    catalog = spark.createDataFrame([("NOVIPAX",), ("NOVIPAX-XR",), ("NOVIPAX XR",), ("ÉLAN",), ("--",), ("MIX OF THREE",)], "product string")
    want = {"NOVIPAX": "NOVIPAX", "novipax, 5 MG": "NOVIPAX", "NOVIPAX/XR (30)": "NOVIPAX XR", "NOVIPAXOL": None, "élan*": "ÉLAN",
            "\tMIX OF": None, "MIX OF THREE" + " MORE" * 50_000: "MIX OF THREE", "?!": None, "": None, None: None}
    silver = spark.createDataFrame([(p, 2.5) for p in want for _ in range(2)], "product string, revenue double")
    matches = product_names.match_products(silver, catalog)
    found = product_names.product_name_matches(silver, matches).collect()
    assert {r["product"]: r.catalog_product for r in found} == want and {(r.record_count, r.total_revenue) for r in found} == {(2, 5.0)}
    named = product_names.with_catalog_names(silver, matches)
    assert named.columns == silver.columns and named.count() == silver.count()
    assert {r["product"] for r in named.collect()} == {v or k for k, v in want.items()}
    assert product_names.match_products(silver, catalog.where("false")).count() == 0


def test_components_add_up_to_the_forecast(spark):
    months = [dt.date(2021 + m // 12, m % 12 + 1, 1) for m in range(36)]
    season = [300 * np.sin(2 * np.pi * m / 12) for m in range(36)]
    rows = [("A", d, float(2000 + 10 * m + 50 * max(0, m - 18) + s)) for m, (d, s) in enumerate(zip(months, season, strict=True))]
    series = spark.createDataFrame([*rows, ("ONE", months[0], 5.0)], "product string, ds date, y double")
    parts = forecast.forecast_components(series).toPandas().sort_values(["product", "date"], ignore_index=True)
    whole = forecast.additive_forecast(series).toPandas().sort_values(["product", "date"], ignore_index=True)
    assert parts[["product", "date"]].equals(whole[["product", "date"]])
    assert parts[parts["product"] == "ONE"][["trend", "trend_lower", "trend_upper", "season"]].isna().all().all()
    a = parts[parts["product"] == "A"]
    assert (a.trend + a.season - whole.forecasted_revenue[a.index]).abs().max() <= 0.02
    assert np.corrcoef(a.season[:36], season)[0, 1] > 0.99 and a.season.abs().max() == pytest.approx(300, rel=0.15)
    width = (a.trend_upper - a.trend_lower).to_numpy()
    assert (width[:36] == 0).all() and (np.diff(width[35:]) > 0).all()
