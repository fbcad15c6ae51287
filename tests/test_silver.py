"""Silver cleaning: the basic cases plus every edge decision of the cleaning rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxcast.operators import cleaning
from tests.helpers import T0, sale, sales_df

AS_OF = dt.date(2025, 1, 1)


def clean(spark, *rows, **kw):
    return cleaning.silver_clean(sales_df(spark, *rows), as_of=kw.pop("as_of", AS_OF), **kw)


def ids(df):
    return sorted(r.record_id for r in df.select("record_id").collect())


def test_a_delivery_with_many_faults(spark):
    # Each made-up row has the fault that its id names; only sound records stay, once each.
    day = dt.timedelta(days=1)
    rows = [
        sale(record_id="sound"), sale(record_id="resent"), sale(record_id="resent", received_at=T0 + day),
        sale(record_id="resent", source_file="clinics_0121.csv", revenue=9.99, received_at=T0 + day),
        sale(record_id=None), sale(record_id=None, revenue=-1.0), sale(record_id="refund", revenue=-351.6),
        sale(record_id="free", revenue=0.0), sale(record_id="returned", units_sold=-8), sale(record_id="no units", units_sold=0),
        sale(record_id="cheap", revenue=0.01), sale(record_id="Sound"),
    ]
    out = clean(spark, *rows)
    assert ids(out) == ["Sound", "cheap", "resent", "sound"]
    assert out.where("record_id = 'resent'").first().revenue == 351.6


def test_untidy_text_and_price(spark):
    untidy = sale(product=" novipax", category="Dermal ", subject_area="  clinics  ", sales_team="cOAST", region="or",
                  units_sold=3, revenue=100.0)
    r = clean(spark, untidy).first()
    assert (r.product, r.category, r.subject_area, r.sales_team, r.region) == ("NOVIPAX", "DERMAL", "CLINICS", "COAST", "OR")
    assert r.avg_unit_price == 33.33


def test_unit_price_rounds_half_up(spark):
    assert clean(spark, sale(revenue=0.125, units_sold=1)).first().avg_unit_price == 0.13


@pytest.mark.parametrize("text", ["2023-02-30", "2023-1-5", " 2023-01-05", "2023-01-05 10:00", "", "01/05/2023", "soon"])
def test_malformed_dates_dropped(spark, text):
    assert clean(spark, sale(sale_date=text)).count() == 0


def test_required_fields(spark):
    rows = [sale(record_id="a", category=None), sale(record_id="b", revenue=float("nan")),
            sale(record_id="c", units_sold=None), sale(record_id="d", category=""), sale(record_id="e")]
    assert [r.record_id for r in clean(spark, *rows).collect()] == ["e"]


def test_first_delivered_wins_then_filtered(spark):
    # The first delivered copy is invalid, so the record disappears rather than falling back.
    first = sale(revenue=-5.0, received_at=T0)
    later = sale(revenue=10.0, received_at=T0 + dt.timedelta(days=30))
    assert clean(spark, later, first).count() == 0


def test_defaults_fill_nulls_only(spark):
    rows = clean(spark, sale(record_id="a", region=None), sale(record_id="b", region=" ")).orderBy("record_id").collect()
    assert [r.region for r in rows] == ["UNKNOWN", ""]


def test_ids_exact_and_rep_not_folded(spark):
    rows = clean(spark, sale(record_id="a", rep_id="rep1"), sale(record_id="A"), sale(record_id="a ")).collect()
    assert sorted(r.record_id for r in rows) == ["A", "a", "a "]
    assert {r.rep_id for r in rows if r.record_id == "a"} == {"rep1"}


def test_trim_keeps_tabs_and_upper_is_unicode(spark):
    r = clean(spark, sale(product="\tstraße é ")).first()
    assert r.product == "\tSTRASSE É"


def test_as_of_inclusive(spark):
    rows = [sale(record_id="a", sale_date="2025-01-01"), sale(record_id="b", sale_date="2025-01-02")]
    assert [r.record_id for r in clean(spark, *rows).collect()] == ["a"]


def test_run_time_is_one_value(spark):
    at = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    out = clean(spark, sale(record_id="a"), sale(record_id="b"), at=at)
    assert {r.silver_processed_at for r in out.collect()} == {dt.datetime(2024, 5, 1, 12)}


def test_strict_raises_on_any_malformed_date(spark):
    # The bad date sits on a row that later steps would drop anyway (null id).
    df = sales_df(spark, sale(), sale(record_id=None, sale_date="2023-02-30"))
    with pytest.raises(Exception, match="malformed"):
        cleaning.silver_clean(df, as_of=AS_OF, strict=True).collect()


def test_strict_accepts_null_dates(spark):
    df = sales_df(spark, sale(), sale(record_id="x", sale_date=None))
    assert cleaning.silver_clean(df, as_of=AS_OF, strict=True).count() == 1


def test_rejects_partition_the_input(spark):
    rows = [sale(record_id="a"), sale(record_id="a", received_at=T0 + dt.timedelta(days=1)),
            sale(record_id=None), sale(record_id="b", sale_date="2023-13-01"), sale(record_id="c", revenue=0.0),
            sale(record_id="d", units_sold=None), sale(record_id="e", sale_date="2030-01-01")]
    df = sales_df(spark, *rows)
    kept = cleaning.silver_clean(df, as_of=AS_OF)
    rejected = cleaning.silver_rejects(df, as_of=AS_OF)
    reasons = sorted((r.record_id or "", r.reason) for r in rejected.collect())
    assert reasons == [("", "missing_field"), ("a", "duplicate"), ("b", "bad_date"),
                       ("c", "revenue_not_positive"), ("d", "units_not_positive"), ("e", "future_date")]
    assert kept.count() + rejected.count() == len(rows)


def test_same_result_at_any_partitioning(spark):
    rows = [sale(record_id=f"r{i % 37}", revenue=float(i + 1), received_at=T0 + dt.timedelta(hours=i % 5))
            for i in range(300)]
    one = sales_df(spark, *rows).coalesce(1)
    many = sales_df(spark, *rows).repartition(8)
    a = sorted(map(tuple, cleaning.silver_clean(one, as_of=AS_OF).drop("silver_processed_at").collect()))
    b = sorted(map(tuple, cleaning.silver_clean(many, as_of=AS_OF).drop("silver_processed_at").collect()))
    assert a == b


def test_latest_version_wins(spark):
    rows = [sale(record_id="a", revenue=10.0), sale(record_id="a", revenue=20.0, received_at=T0 + dt.timedelta(days=3)),
            sale(record_id="b", revenue=10.0), sale(record_id="b", revenue=-10.0, received_at=T0 + dt.timedelta(days=3))]
    out = cleaning.latest_versions(sales_df(spark, *rows), as_of=AS_OF).collect()
    assert [(r.record_id, r.revenue) for r in out] == [("a", 20.0)]


def test_rejects_expand_large_copy_groups_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "EXPAND_CHUNK", 3)
    rows = [sale(record_id="hot")] * 10 + [sale(record_id="hot", revenue=1.0, received_at=T0 + dt.timedelta(days=2))] * 4
    out = cleaning.silver_rejects(sales_df(spark, *rows), as_of=AS_OF).collect()
    assert len(out) == 13 and {r.reason for r in out} == {"duplicate"}
    assert sum(1 for r in out if r.revenue == 1.0) == 4


def test_single_step_helpers(spark):
    df = sales_df(spark, sale(record_id="a"), sale(record_id="b", revenue=0.0), sale(record_id="c", units_sold=-1),
                  sale(record_id="d", sale_date="2031-01-01"))
    parsed = cleaning.parse_sale_date(df)
    assert {r.record_id for r in cleaning.keep_positive_revenue(parsed).collect()} == {"a", "c", "d"}
    assert {r.record_id for r in cleaning.keep_positive_units(parsed).collect()} == {"a", "b", "d"}
    assert {r.record_id for r in cleaning.drop_future_dates(parsed, as_of=AS_OF).collect()} == {"a", "b", "c"}
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    r = cleaning.add_lineage(df.drop("source_file"), "feed.csv", at=at).first()
    assert (r.source_file, r.pipeline_version, r.ingested_at) == ("feed.csv", "1.0.0", dt.datetime(2024, 1, 1))


def test_first_and_latest_views_equal_their_single_forms(spark):
    rows = [sale(record_id=f"r{i % 9}", revenue=float(i % 5) - 1.0, units_sold=1 + i % 3,
                 received_at=T0 + dt.timedelta(days=i % 4), source_file=f"f{i % 2}.csv") for i in range(60)]
    df = sales_df(spark, *rows)
    first, latest = cleaning.first_and_latest(df, as_of=AS_OF)
    key = lambda d: sorted(map(tuple, d.drop("silver_processed_at").collect()))
    assert key(first) == key(cleaning.silver_clean(df, as_of=AS_OF))
    assert key(latest) == key(cleaning.latest_versions(df, as_of=AS_OF))


def test_only_records_with_possible_rejects_are_looked_through(spark, monkeypatch):
    df = sales_df(spark, sale(record_id="once"), sale(record_id="twice"), sale(record_id="twice"), sale(record_id="bad", revenue=0.0))
    for limit in (cleaning.BROADCAST_RECORDS, 0):
        monkeypatch.setattr(cleaning, "BROADCAST_RECORDS", limit)
        found = cleaning.with_possible_rejects(df, F.col("revenue") <= 0)
        assert sorted(r.record_id for r in found.collect()) == ["bad", "twice", "twice"]
        assert cleaning.silver_rejects(df, as_of=AS_OF).count() == 2
