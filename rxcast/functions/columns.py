"""Scalar and aggregate column expressions.

Money is summed exactly: each 2-place double is cast to a decimal (Spark converts a
double through its shortest decimal text, so 155654.11 becomes exactly 155654.11),
summed as a decimal and rounded half up once at the end. Every expression here is
independent of the session's ANSI setting (``try_`` forms, explicit guards).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for exact money arithmetic: 24 integer digits, 4 fraction digits.
MONEY_TYPE = "decimal(28,4)"

# A sale date must be written exactly as four, two and two ASCII digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text to a date only if it is exactly ``yyyy-MM-dd`` and names a real day.

    Once the pattern has fixed the shape, the built-in string-to-date cast (about twice
    as fast as a pattern formatter) does the calendar check; other formats use one.
    """
    c = _col(c)
    if fmt != "yyyy-MM-dd":
        return F.try_to_date(c, fmt)
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces (not tabs) and upper-case with full Unicode rules."""
    return F.upper(F.trim(_col(c)))


def as_date(value: str | _dt.date | None) -> Column:
    """A date literal, or today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def run_time(at: _dt.datetime | None) -> Column:
    """A timestamp literal for a run, or the query's current timestamp when None."""
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def exact_money(c: str | Column) -> Column:
    """A money double as an exact decimal; NaN and infinities become null."""
    return _col(c).try_cast(MONEY_TYPE)


def money_total(c: str | Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of a money column, rounded half up, as a double."""
    return F.round(F.sum(exact_money(c)), scale).cast("double")


def half_up_mean(c: str | Column) -> Column:
    """Aggregate: mean of 2-place values rounded half up to 2 places, computed in integer cents.

    With ``s`` the sum of cents and ``n`` the count, the rounded mean in cents is
    ``sign(s) * floor((2|s| + n) / 2n)``; decimal arithmetic keeps it exact at any size.
    """
    cents = F.round(_col(c) * 100).try_cast("decimal(28,0)")
    s = F.sum(cents).cast("decimal(38,0)")
    n = F.count(cents).cast("decimal(38,0)")
    quotient = _floor_div(F.abs(s) * 2 + n, n * 2)
    signed = F.when(quotient == 0, F.lit(0.0)).otherwise((F.signum(s) * quotient / 100).cast("double"))
    return F.when(n > 0, signed)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral decimals."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _integral(c: Column, scale: int = 4) -> Column:
    """An exact money decimal as an integer count of 10^-scale units."""
    return (c * (10 ** scale)).cast("decimal(38,0)")


def quotient_half_up(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half up (away from zero) to ``digits`` places, exactly.

    Both inputs are integral decimals; the result is a double, null when ``den`` is
    null or zero.
    """
    scale = F.lit(10 ** digits).cast("decimal(38,0)")
    a = F.abs(num) * scale * 2 + F.abs(den)
    b = F.abs(den) * 2
    q = _floor_div(a, b)
    signed = F.when(q == 0, F.lit(0.0)).otherwise((F.signum(num) * F.signum(den) * q / scale).cast("double"))
    return F.when(den != 0, signed)


def percent_change(current: str | Column, previous: str | Column, scale: int = 2) -> Column:
    """``(current - previous) / previous * 100`` on exact decimals, rounded half up.

    Null when ``previous`` is null or zero.
    """
    cur = _integral(exact_money(current))
    prev = _integral(exact_money(previous))
    return quotient_half_up((cur - prev) * 100, prev, scale)


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """Exact ratio of two money decimals rounded half up; null when the denominator is 0."""
    return quotient_half_up(_integral(numerator), _integral(denominator), scale)


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of a month from integer year and month columns."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))
