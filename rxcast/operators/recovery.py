"""Sales that cleaning drops only because their date is written in an unusual way."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcast.functions import strict_date
from rxcast.operators import cleaning

#: Readable ways to write a day, tried in this order: a pattern, and its groups for year, month and day.
DATE_FORMS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", (1, 2, 3)),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}\z", (1, 2, 3)),
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", (3, 1, 2)),
]


def readable_date(text: Column) -> Column:
    """The day that ``text`` names in one of DATE_FORMS, edge spaces aside; null if there is no such day."""
    text = F.trim(text)
    found = F.lit(None).cast("date")
    for pattern, (year, month, day) in reversed(DATE_FORMS):
        parts = [F.regexp_extract(text, pattern, year)] + [F.lpad(F.regexp_extract(text, pattern, g), 2, "0") for g in (month, day)]
        found = F.when(text.rlike(pattern), F.concat_ws("-", *parts).try_cast("date")).otherwise(found)
    return found


def recover_misdated_sales(sales: DataFrame, as_of: str | _dt.date | None = None, at: _dt.datetime | None = None) -> DataFrame:
    """Silver rows for records that cleaning knows only with a malformed, but readable date.

    A record is left out if any of its rows has a proper date and all required fields: cleaning
    has decided on it then, even if it dropped the record for its values. The recovered rows go
    through the same steps as others, from the defaults on. ``raw_sale_date`` keeps the date as
    it was written. Only the ids of properly dated rows are shuffled to find what is missing.
    """
    proper = strict_date("sale_date").isNotNull()
    complete = sales.where(~cleaning.missing_required())
    known = complete.where(proper).select("record_id")
    lost = complete.where(~proper).withColumns({"raw_sale_date": F.col("sale_date"), "sale_date": readable_date(F.col("sale_date"))})
    lost = lost.where(F.col("sale_date").isNotNull()).join(known, "record_id", "left_anti")
    kept = cleaning.keep_valid_values(cleaning.dedupe(cleaning.fill_defaults(lost)), as_of)
    out = cleaning.finish(kept, at)
    columns = [c for c in cleaning.silver_columns(out) if c != "raw_sale_date"]
    return out.select(*columns, "raw_sale_date")
