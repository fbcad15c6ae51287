"""Properties of silver and the marts over generated dirty rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxcast.operators import cleaning, marts, reports
from tests.helpers import T0, sale, sales_df

AS_OF = dt.date(2025, 1, 1)

# Generated sale rows, made up for the test, with dirty values of every kind.
rows = st.lists(
    st.builds(
        lambda rid, day, prod, cat, team, units, rev, late, src: sale(
            record_id=rid, sale_date=day, product=prod, category=cat, sales_team=team,
            units_sold=units, revenue=rev, received_at=T0 + dt.timedelta(days=late), source_file=src),
        rid=st.sampled_from(["a", "A", "a ", "b", "c", None]),
        day=st.sampled_from(["2023-01-05", "2023-02-30", "2024-07-01", "2031-01-01", None, " 2023-01-05"]),
        prod=st.sampled_from(["zephralin ", "ZEPHRALIN", "\tREBIF", None, ""]),
        cat=st.sampled_from(["X", "y", "", None, "007"]),
        team=st.sampled_from(["T1", None, " t2 "]),
        units=st.sampled_from([1, 3, 0, -2, None]),
        rev=st.sampled_from([10.0, 0.125, 0.0, -5.0, float("nan"), None, 1e6]),
        late=st.integers(0, 3),
        src=st.sampled_from(["f1.csv", "f2.csv"]),
    ),
    min_size=1, max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_silver_and_marts_laws(spark, data):
    df = sales_df(spark, *data)
    silver = cleaning.silver_clean(df, as_of=AS_OF)
    rejects = cleaning.silver_rejects(df, as_of=AS_OF)
    kept = silver.collect()
    assert len({r.record_id for r in kept}) == len(kept)
    assert len(kept) + rejects.count() == len(data)
    product, team = marts.product_monthly_mart(silver), marts.team_monthly_mart(silver)
    units = sum(r.units_sold for r in kept)
    for mart in (product, team):
        agg = mart.agg(F.sum("record_count"), F.sum("total_units")).first()
        assert (agg[0] or 0, agg[1] or 0) == (len(kept), units)
    assert all(r.balanced for r in reports.mart_reconciliation(silver, product, team).collect())
    again = cleaning.silver_clean(df.repartition(5), as_of=AS_OF).drop("silver_processed_at").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, silver.drop("silver_processed_at").collect()))


# Field texts made up for the test: commas, quotes, spaces and non-ASCII letters.
field_text = st.text(alphabet=st.sampled_from(list('ab ,"é\t1')), max_size=8)
