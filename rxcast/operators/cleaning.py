"""Silver cleaning: parse, require, fill, deduplicate, filter, standardise, derive.

The steps run in a fixed order because the order changes results: deduplication
happens before the value filters, so a record whose kept row is invalid disappears
instead of falling back to another copy.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.functions import as_date, clean_text, run_time, strict_date

# Default order that decides which delivered row of a record is kept: the earliest
# landing, then the smallest file name.
FIRST_DELIVERED = ["received_at", "source_file"]


def parse_sale_date(df: DataFrame, col: str = "sale_date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Replace the sale date text by a date; malformed or impossible days become null."""
    return df.withColumn(col, strict_date(col, fmt))


class MalformedDateError(ValueError):
    """Raised in strict mode when a present sale date is not a real ``yyyy-MM-dd`` day."""


def assert_valid_dates(df: DataFrame, col: str = "sale_date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Fail on any present date text that is not a real ``fmt`` day, before anything runs.

    The check is its own small job over every row (only the id and date columns are
    read, and it stops at the first hit), so no later filter can hide a row from it
    and nothing is written when it fails.
    """
    c = F.col(col)
    hit = df.where(c.isNotNull() & strict_date(c, fmt).isNull()).select("record_id", col).limit(1).collect()
    if hit:
        raise MalformedDateError(f"malformed {col} {hit[0][1]!r} in record {hit[0][0]!r}")
    return df


def missing_required(cols: Sequence[str] = schemas.REQUIRED_COLUMNS) -> Column:
    """True when a required column is null, the category is empty or revenue is NaN."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    if "category" in cols:
        cond = cond | (F.col("category") == "")
    if "revenue" in cols:
        cond = cond | F.isnan(F.col("revenue"))
    return cond


def require_fields(df: DataFrame, cols: Sequence[str] = schemas.REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing a required field (empty category and NaN revenue count as missing)."""
    return df.where(~missing_required(cols))


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Set null descriptive fields to their default; empty text is left as it is."""
    defaults = dict(schemas.DEFAULT_FILLS if defaults is None else defaults)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def dedupe_order(df: DataFrame, order_by: Sequence[str | Column] | None = None,
                 key: str = "record_id") -> list[Column]:
    """Sort columns deciding the kept row: ``order_by`` and then every other column.

    The trailing columns only break exact ties, so the same input always keeps the same
    row whatever its partitioning.
    """
    order_by = list(FIRST_DELIVERED if order_by is None else order_by)
    named = {o for o in order_by if isinstance(o, str)}
    cols = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order_by]
    cols += [F.col(c).asc_nulls_last() for c in df.columns if c not in named and c != key
             and not c.startswith("_")]
    return cols


def dedupe(df: DataFrame, key: str = "record_id",
           order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one whole row per key, the first in ``order_by`` (default: first delivered).

    ``row_number() == 1`` lets Spark insert a map-side group limit, so a key repeated
    many times is cut down before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*dedupe_order(df, order_by, key))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def valid_values(as_of: str | _dt.date | None = None) -> Column:
    """Positive revenue, positive units and a sale date not after ``as_of``."""
    return (
        (F.col("revenue") > 0)
        & (F.col("units_sold") > 0)
        & (F.col("sale_date") <= as_of_date(as_of))
    )


def as_of_date(as_of: str | _dt.date | None) -> Column:
    return as_date(as_of)


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is above zero (nulls go too)."""
    return df.where(F.col(col) > 0)


def keep_positive_revenue(df: DataFrame) -> DataFrame:
    return keep_positive(df, "revenue")


def keep_positive_units(df: DataFrame) -> DataFrame:
    return keep_positive(df, "units_sold")


def drop_future_dates(df: DataFrame, col: str = "sale_date", as_of: str | _dt.date | None = None) -> DataFrame:
    """Keep rows dated on or before ``as_of`` (default: today)."""
    return df.where(F.col(col) <= as_of_date(as_of))


def add_lineage(df: DataFrame, source_file: str | Column, version: str = schemas.PIPELINE_VERSION,
                at: _dt.datetime | None = None) -> DataFrame:
    """Bronze lineage columns: ingest time, the delivering file and the job version."""
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns({"ingested_at": run_time(at), "source_file": src, "pipeline_version": F.lit(version)})


def keep_valid_values(df: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Keep rows with revenue > 0, units_sold > 0 and sale_date <= as_of."""
    return df.where(valid_values(as_of))


def standardize_text(df: DataFrame, cols: Sequence[str] = schemas.TEXT_COLUMNS) -> DataFrame:
    """Trim spaces and upper-case the descriptive text columns."""
    return df.withColumns({c: clean_text(c) for c in cols})


def add_calendar_parts(df: DataFrame, col: str = "sale_date", prefix: str = "sale") -> DataFrame:
    return df.withColumns(
        {
            f"{prefix}_year": F.year(col),
            f"{prefix}_month": F.month(col),
            f"{prefix}_quarter": F.quarter(col),
        }
    )


def add_unit_price(df: DataFrame) -> DataFrame:
    """``avg_unit_price``: revenue over units, rounded half up to 2 places."""
    return df.withColumn(
        "avg_unit_price", F.round(F.try_divide(F.col("revenue"), F.col("units_sold")), 2)
    )


def stamp_processed(df: DataFrame, at: _dt.datetime | None = None,
                    col: str = "silver_processed_at") -> DataFrame:
    return df.withColumn(col, run_time(at))


def prepare(df: DataFrame, strict: bool = False) -> DataFrame:
    """Steps 1 to 3: parse the date, drop rows missing required fields, fill defaults."""
    if strict:
        df = assert_valid_dates(df)
    return fill_defaults(require_fields(parse_sale_date(df)))


def finish(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Step 6: standardise text and add calendar parts, unit price and the run time."""
    return stamp_processed(add_unit_price(add_calendar_parts(standardize_text(df))), at)


def silver_columns(df: DataFrame) -> list[str]:
    """Silver's column order: raw fields, pass-through columns, then derived ones."""
    derived = ["sale_year", "sale_month", "sale_quarter", "avg_unit_price", "silver_processed_at"]
    middle = [c for c in df.columns if c not in schemas.RAW_COLUMNS and c not in derived]
    return schemas.RAW_COLUMNS + middle + derived


def silver_clean(
    sales: DataFrame,
    as_of: str | _dt.date | None = None,
    at: _dt.datetime | None = None,
    order_by: Sequence[str | Column] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and deduplicate delivered sale rows into silver: one valid row per record.

    ``order_by`` decides which row of a record is kept (default: first delivered);
    ``strict`` fails the job on any malformed present sale date.
    """
    prepared = prepare(sales, strict=strict)
    kept = keep_valid_values(dedupe(prepared, "record_id", order_by), as_of)
    out = finish(kept, at)
    return out.select(*silver_columns(out))


REJECT_REASONS = [
    "missing_field",
    "bad_date",
    "duplicate",
    "revenue_not_positive",
    "units_not_positive",
    "future_date",
]


# Repeated copies are re-expanded in chunks of at most this many rows per task.
EXPAND_CHUNK = 1_000_000
# Up to this many records with possible rejects are broadcast, as one number each.
BROADCAST_RECORDS = 1_000_000


def _prepared_order(order_by: Sequence[str | Column] | None, cols: Sequence[str]) -> list[Column]:
    """Silver's ranking, written over raw columns: parsed date and filled defaults."""
    prepared = {"sale_date": strict_date("sale_date")}
    prepared.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in schemas.DEFAULT_FILLS.items()})
    named = list(FIRST_DELIVERED if order_by is None else order_by)
    order = [prepared.get(o, F.col(o)).asc_nulls_last() if isinstance(o, str) else o for o in named]
    order += [prepared.get(c, F.col(c)).asc_nulls_last() for c in cols if c != "record_id" and c not in named]
    return order


def with_possible_rejects(rows: DataFrame, invalid: Column) -> DataFrame:
    """The rows of all records that have several rows or an ``invalid`` one.

    Only a hash per record is shuffled to find them. Two records that share a hash are both
    returned. Where few records are left, the rows stay where they are.
    """
    record = F.xxhash64("record_id")
    found = (rows.groupBy(record.alias("_record")).agg(F.count(F.lit(1)).alias("_n"), F.max(invalid).alias("_invalid"))
             .where((F.col("_n") > 1) | F.col("_invalid")).select("_record"))
    small = found.limit(BROADCAST_RECORDS + 1).count() <= BROADCAST_RECORDS
    return rows.join(F.broadcast(found) if small else found, record == F.col("_record"), "left_semi")


def silver_rejects(
    sales: DataFrame,
    as_of: str | _dt.date | None = None,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Every input row that silver does not keep, unchanged, with the first rule that removed it.

    Pre-aggregated so that no record id or group of identical copies lands in one task:
    rows that pass the required-field and date rules are first collapsed to distinct
    contents with a copy count (partial aggregation), silver's ranking picks each
    record's kept content among those (cut to one per record map-side), and a join on
    the record id -- which adaptive execution splits if one id is hot -- marks it. Each
    content then yields ``copies - 1`` duplicates (``copies`` if it is not the kept one),
    re-expanded in bounded chunks spread over tasks, and the kept content is checked
    against the value rules. Rows failing the first rules never enter the join, nor do the
    valid rows of records delivered once.
    """
    raw_cols = list(sales.columns)
    parsed = strict_date("sale_date")
    early_reason = F.when(missing_required(), F.lit("missing_field")).when(parsed.isNull(), F.lit("bad_date"))
    early = sales.withColumn("reason", early_reason).where(F.col("reason").isNotNull())

    as_of_c = as_of_date(as_of)
    value_reason = (
        F.when(~(F.col("revenue") > 0), F.lit("revenue_not_positive"))
        .when(F.col("units_sold").isNull() | ~(F.col("units_sold") > 0), F.lit("units_not_positive"))
        .when(parsed > as_of_c, F.lit("future_date"))
    )
    survivors = sales.where(~missing_required() & parsed.isNotNull())
    survivors = with_possible_rejects(survivors, value_reason.isNotNull())
    contents = survivors.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("record_id").orderBy(*_prepared_order(order_by, raw_cols))
    kept = (contents.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*[F.col(c).alias(f"_k_{c}") for c in raw_cols]))
    j = contents.join(kept, contents["record_id"] == kept["_k_record_id"])
    same = F.lit(True)
    for c in raw_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    j = j.withColumn("_is_kept", same)

    n_dup = F.col("_copies") - F.when(F.col("_is_kept"), 1).otherwise(0)
    # One pass over the joined contents gives both kinds of reject: the surplus copies,
    # and the kept content itself when it fails a value rule.
    entries = F.filter(F.array(
        F.when(n_dup > 0, F.struct(F.lit("duplicate").alias("reason"), n_dup.cast("long").alias("n"))),
        F.when(F.col("_is_kept") & value_reason.isNotNull(),
               F.struct(value_reason.alias("reason"), F.lit(1).cast("long").alias("n"))),
    ), lambda e: e.isNotNull())
    flat = j.select(*raw_cols, F.explode(entries).alias("_e")).select(*raw_cols, "_e.reason", "_e.n")
    chunks = F.sequence(F.lit(0), F.floor((F.col("n") - 1) / EXPAND_CHUNK).cast("long"))
    pieces = (flat.select(*raw_cols, "reason", "n", F.explode(chunks).alias("_c"))
              .withColumn("_len", F.least(F.lit(EXPAND_CHUNK), F.col("n") - F.col("_c") * EXPAND_CHUNK)))
    later = (pieces.repartition("_c", *raw_cols)
             .select(*raw_cols, F.explode(F.array_repeat(F.col("reason"), F.col("_len").cast("int"))).alias("reason")))
    return early.select(*raw_cols, "reason").unionByName(later)


def dedupe_sale_records(sales: DataFrame, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One whole raw row per non-null record id, the first delivered, before any cleaning."""
    return dedupe(sales.where(F.col("record_id").isNotNull()), "record_id", order_by)


def latest_versions(
    sales: DataFrame,
    as_of: str | _dt.date | None = None,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Silver where the latest delivered version of every record wins.

    Rows are prepared (date, required fields, defaults, text); the current version of a
    record is its prepared row with the latest landing, then the largest file name.
    The record is kept only if that version passes the value filters, so a later
    refund or correction changes or removes it.
    """
    prepared = prepare(sales)
    latest_first = [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    current = dedupe(prepared, "record_id", latest_first)
    out = finish(keep_valid_values(current, as_of), at)
    return out.select(*silver_columns(out))


def first_and_latest_tagged(
    sales: DataFrame,
    as_of: str | _dt.date | None = None,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Silver under both choices of a record's row, in one table with a ``view`` column.

    ``view`` is ``'first'`` (first delivered, as :func:`silver_clean`) or ``'latest'``
    (as :func:`latest_versions`). Both rankings partition the prepared rows by record
    id, so one exchange serves the two ``row_number`` windows, and a row kept by both
    choices is emitted once per view.
    """
    prepared = prepare(sales)
    first_w = Window.partitionBy("record_id").orderBy(*dedupe_order(prepared, None))
    latest_first = [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    latest_w = Window.partitionBy("record_id").orderBy(*dedupe_order(prepared, latest_first))
    ranked = prepared.withColumns({"_first": F.row_number().over(first_w), "_latest": F.row_number().over(latest_w)})
    tags = F.filter(F.array(F.when(F.col("_first") == 1, F.lit("first")),
                            F.when(F.col("_latest") == 1, F.lit("latest"))), lambda t: t.isNotNull())
    rows = (ranked.where((F.col("_first") == 1) | (F.col("_latest") == 1))
            .withColumn("view", F.explode(tags)).drop("_first", "_latest"))
    out = finish(keep_valid_values(rows, as_of), at)
    return out.select(*silver_columns(out.drop("view")), "view")


def first_and_latest(
    sales: DataFrame,
    as_of: str | _dt.date | None = None,
    at: _dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The first-delivered and latest silver views as two DataFrames (see the tagged form)."""
    tagged = first_and_latest_tagged(sales, as_of, at)
    return (tagged.where(F.col("view") == "first").drop("view"),
            tagged.where(F.col("view") == "latest").drop("view"))
