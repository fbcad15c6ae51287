"""CSV feed parsing, layers, CSV export, publishing and synthetic sales."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast import schemas
from rxcast.operators import synthetic
from rxcast.sources import csv_files, versions
from tests.helpers import T0, sale, sales_df

HEADER = ",".join(schemas.RAW_COLUMNS)
GOOD = "id1,2023-01-05,ZEPHRALIN,RETINAL,DIRECT,WEST TEAM,01234,ACC1,10,1000.50,5000.25,NY,REP1"


def lines_df(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_csv_export_round_trip(spark, tmp_dir):
    # Awkward text values made up for the test.
    rows = [sale(record_id="a", product='x, "quoted"', category=""), sale(record_id="b", product=None, region="\tNY "),
            sale(record_id="c", product="\u0001odd", revenue=float("nan"), sales_amount=0.1 + 0.2),
            sale(record_id="d", product="multi\nline", rep_id="é" * 300)]
    df = sales_df(spark, *rows)
    path = f"{tmp_dir}/csv"
    csv_files.write_csv(df, path)
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, schemas.SALES_SCHEMA)
    key = lambda r: r.record_id
    got, want = sorted(back.collect(), key=key), sorted(df.collect(), key=key)
    assert len(got) == 4
    for g, w in zip(got, want):
        for c in schemas.SALES_COLUMNS:
            gv, wv = g[c], w[c]
            assert (gv == wv) or (isinstance(gv, float) and gv != gv and wv != wv), (c, gv, wv)


def test_publish_replaces_key(spark, tmp_dir):
    fc = spark.createDataFrame([(dt.date(2024, 1, 1), 1.5, 1.0, 2.0, "P")], schemas.FORECAST_SCHEMA)
    base = f"file://{tmp_dir}/store"
    csv_files.publish(fc, base, "k/sales_forecast.csv")
    target = csv_files.publish(fc.withColumn("product", F.lit("Q")), base, "k/sales_forecast.csv")
    back = csv_files.read_csv(spark, target, schemas.FORECAST_SCHEMA).collect()
    assert [r.product for r in back] == ["Q"]


def test_synthetic_sales_reproducible(spark):
    cat = spark.createDataFrame([("A", "X", dt.date(2020, 1, 1)), ("B", "Y", dt.date(2020, 1, 1))],
                                "product string, category string, launch_date date")
    dom = spark.createDataFrame([(d, f"{d}_{i}") for d in synthetic.DOMAINS for i in range(3)],
                                "domain string, value string")
    a = synthetic.generate_sales(spark, cat, dom, n=2000, seed=7, partitions=1)
    b = synthetic.generate_sales(spark, cat, dom, n=2000, seed=7, partitions=5)
    c = synthetic.generate_sales(spark, cat, dom, n=2000, seed=8)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    rows = a.collect()
    assert len({r.record_id for r in rows}) == 2000
    assert all(1 <= r.units_sold <= 100 and "2023-01-01" <= r.sale_date <= "2024-12-31" for r in rows)
    assert {(r.product, r.category) for r in rows} == {("A", "X"), ("B", "Y")}
    counts = a.groupBy("region").count().collect()
    assert all(abs(r["count"] - 2000 / 3) < 4 * (2000 * (1 / 3) * (2 / 3)) ** 0.5 for r in counts)


def test_a_failed_publication_leaves_the_last_one(spark, tmp_dir):
    one = spark.createDataFrame([("x", 1)], "k string, n int")
    csv_files.publish(one, tmp_dir, "f.csv")
    with pytest.raises(Exception):
        csv_files.publish(one.union(one.select("k", F.raise_error(F.lit("stop")).cast("int"))), tmp_dir, "f.csv")
    assert csv_files.read_published(spark, tmp_dir, "f.csv", one.schema).collect() == one.collect()
    assert csv_files.read_published(spark, tmp_dir, "other.csv", one.schema).count() == 0
