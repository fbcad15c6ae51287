import datetime as dt

import pytest

from rxcast import schemas
from rxcast.plans import catch_up

DAY = dt.date(2025, 1, 1)


def rows(df):
    """All rows but for run times, in order."""
    kept = [c for c in df.columns if c not in ("ingested_at", "silver_processed_at")]
    return sorted(map(repr, df.select(*kept).collect()))


def test_a_sale_of_tomorrow_waits_for_its_day(spark, tmp_dir):
    line = "r1,2025-01-02,NOVIPAX,DERMAL,CLINICS,COAST,00731,ACC1,2,5.0,10.0,OR,REP1"
    lines = spark.createDataFrame([("a.csv", 1, ",".join(schemas.RAW_COLUMNS)), ("a.csv", 2, line)], "file_name string, line_no int, line string")
    silver = lambda day: {r.stage: r.rows_after for r in catch_up.catch_up_run(spark, lines, tmp_dir, as_of=day).collect()}["silver"]
    assert [silver(DAY), silver(DAY + dt.timedelta(days=1)), silver(DAY + dt.timedelta(days=2))] == [0, 1, 1]
