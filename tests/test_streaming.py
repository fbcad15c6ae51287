"""Streaming jobs over small landed files, stopped and restarted between landings."""

import datetime as dt
import os

from rxcast import schemas
from rxcast.operators import cleaning
from rxcast.plans.jobs import read_bronze
from rxcast.streaming import bronze_stream, silver_stream, upsert
from tests.helpers import T0, sale, sales_df

AS_OF = dt.date(2025, 1, 1)
HEADER = ",".join(schemas.RAW_COLUMNS)


def land_csv(folder, name, rows):
    """Write a delivered CSV file made up for the test."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\n".join([HEADER] + rows) + "\n")


def line(i, cat="ONC"):
    return f"id{i},2023-01-0{1 + i % 9},P{i % 3},{cat},S,T,0{i:04d},ACC{i},{1 + i},10.5,{100 + i}.25,NY,REP1"


def test_bronze_stream_takes_each_file_once(spark, tmp_dir):
    landing, out, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt"
    land_csv(landing, "a.csv", [line(i) for i in range(5)] + [line(0)])
    bronze_stream.start_bronze_ingest(spark, landing, out, ckpt).awaitTermination()
    land_csv(landing, "b.csv", [line(i, cat="") for i in range(5, 8)])
    bronze_stream.start_bronze_ingest(spark, landing, out, ckpt).awaitTermination()
    # Re-landing a taken name is not read again; a restart with nothing new adds nothing.
    land_csv(landing, "a.csv", [line(99)])
    bronze_stream.start_bronze_ingest(spark, landing, out, ckpt).awaitTermination()
    rows = read_bronze(spark, out).collect()
    assert len(rows) == 9
    assert sorted({r.source_file for r in rows}) == ["a.csv", "b.csv"]
    assert {r.category for r in rows if r.source_file == "b.csv"} == {None}
    assert {r.pipeline_version for r in rows} == {"1.0.0"}


def land_sales(spark, folder, rows):
    sales_df(spark, *rows).write.mode("append").parquet(folder)


def test_upsert_latest_wins_and_deletes(spark, tmp_dir):
    b1 = [sale(record_id="a", revenue=10.0), sale(record_id="b", revenue=10.0), sale(record_id="c", revenue=-3.0)]
    b2 = [sale(record_id="a", revenue=20.0, received_at=T0 + dt.timedelta(days=1)),
          sale(record_id="b", revenue=-10.0, received_at=T0 + dt.timedelta(days=1)),
          sale(record_id="c", revenue=7.0, received_at=T0 + dt.timedelta(days=1))]
    landing, table, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    for batch in (b1, b2):
        land_sales(spark, landing, batch)
        upsert.start_silver_upsert(spark, landing, table, ckpt, as_of=AS_OF).awaitTermination()
    upsert.start_silver_upsert(spark, landing, table, ckpt, as_of=AS_OF).awaitTermination()
    got = {(r.record_id, r.revenue) for r in upsert.read_current(spark, table).collect()}
    assert got == {("a", 20.0), ("c", 7.0)}
    want = cleaning.latest_versions(sales_df(spark, *(b1 + b2)), as_of=AS_OF)
    assert got == {(r.record_id, r.revenue) for r in want.collect()}
    # Compaction keeps the table; a later batch still merges on top of the snapshot.
    upsert.compact(spark, table)
    assert {(r.record_id, r.revenue) for r in upsert.read_current(spark, table).collect()} == got
    land_sales(spark, landing, [sale(record_id="a", revenue=-1.0, received_at=T0 + dt.timedelta(days=5)),
                                sale(record_id="b", revenue=30.0, received_at=T0 + dt.timedelta(days=5))])
    upsert.start_silver_upsert(spark, landing, table, ckpt, as_of=AS_OF).awaitTermination()
    after = {(r.record_id, r.revenue) for r in upsert.read_current(spark, table).collect()}
    assert after == {("b", 30.0), ("c", 7.0)}



def _fails(query):
    try:
        query.awaitTermination()
    except Exception:
        return True
    return False


def test_bronze_stream_survives_a_failed_batch(spark, tmp_dir):
    landing, out, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt"
    land_csv(landing, "a.csv", [line(i) for i in range(4)])
    # A plain file where the output folder should be makes the batch fail mid-way.
    with open(out, "w") as fh:
        fh.write("blocked")
    assert _fails(bronze_stream.start_bronze_ingest(spark, landing, out, ckpt))
    os.remove(out)
    land_csv(landing, "b.csv", [line(i) for i in range(4, 6)])
    bronze_stream.start_bronze_ingest(spark, landing, out, ckpt).awaitTermination()
    rows = read_bronze(spark, out).collect()
    assert sorted(r.record_id for r in rows) == [f"id{i}" for i in range(6)]


def test_upsert_survives_a_failed_commit(spark, tmp_dir):
    landing, table, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    land_sales(spark, landing, [sale(record_id="a", revenue=10.0)])
    os.makedirs(table)
    with open(f"{table}/_commits", "w") as fh:
        fh.write("blocked")
    assert _fails(upsert.start_silver_upsert(spark, landing, table, ckpt, as_of=AS_OF))
    os.remove(f"{table}/_commits")
    land_sales(spark, landing, [sale(record_id="a", revenue=12.0, received_at=T0 + dt.timedelta(days=1))])
    upsert.start_silver_upsert(spark, landing, table, ckpt, as_of=AS_OF).awaitTermination()
    got = [(r.record_id, r.revenue) for r in upsert.read_current(spark, table).collect()]
    assert got == [("a", 12.0)]


def test_merged_table_computes_derived_columns_after_the_merge(spark, tmp_dir):
    upsert.merge_batch(spark, sales_df(spark, sale(record_id="a", revenue=10.0, units_sold=4)), 0, tmp_dir, AS_OF)
    upsert.merge_batch(spark, sales_df(spark, sale(record_id="a", revenue=50.0, units_sold=4, received_at=T0 + dt.timedelta(days=1))), 1, tmp_dir, AS_OF)
    table = upsert.read_current(spark, tmp_dir)
    assert [(r.revenue, r.avg_unit_price, r.sale_year, r.sale_quarter) for r in table.collect()] == [(50.0, 12.5, 2023, 1)]
    assert "avg_unit_price:double" not in table._jdf.queryExecution().executedPlan().toString()


def test_stream_state_holds_each_field_once(spark):
    decided = silver_stream.decide_first(cleaning.prepare(sales_df(spark, sale(zip_code=None))))
    assert sorted(decided.schema["_first"].dataType.names) == sorted({"arrival", *schemas.SALES_COLUMNS} - {"record_id"})
    row = silver_stream.newly_decided(decided, AS_OF).first()
    assert (row.zip_code, row.account_id, row.revenue) == (None, "ACC00009130", 351.6)


def test_state_store_writes_rows_without_counting_them(spark, tmp_dir):
    land_sales(spark, f"{tmp_dir}/landing", [sale(record_id="a"), sale(record_id="b")])
    query = silver_stream.start_silver_first_wins(spark, f"{tmp_dir}/landing", f"{tmp_dir}/silver", f"{tmp_dir}/ckpt", as_of=AS_OF)
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert (state.numRowsUpdated, state.numRowsTotal) == (2, 0)
