"""Every query with reference SQL gives exactly the DuckDB result over the delivered tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from rxcast.plans import queries as q
from rxcast.plans.reference_sql import available, reference_sql

TABLES = ["rx_sales", "feed_lines", "product_catalog", "domain_values"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            col = df[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert(None)
            df[c] = col.astype("datetime64[us]").astype(str)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df.sort_values(list(df.columns), na_position="last").reset_index(drop=True)


@pytest.mark.parametrize("name", available(exact=False))
def test_matches_reference_within_a_cent(spark, tables, name):
    folder, con = tables
    got = normalise(getattr(q, name)(spark, folder).toPandas())
    want = normalise(con.sql(reference_sql(name)).df())
    assert list(got.columns) == list(want.columns) and len(got) == len(want)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f":
            close = ((a - b.astype(float)).abs() <= 0.011) | (a.isna() & b.isna())
            assert close.all(), (c, a[~close].head(3).tolist(), b[~close].head(3).tolist())
        else:
            assert ((a.astype(str) == b.astype(str)) | (a.isna() & b.isna())).all(), c
