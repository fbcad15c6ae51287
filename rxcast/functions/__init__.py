"""Column expressions shared by the operators; all are Spark built-ins (JVM side)."""

from rxcast.functions.columns import (
    as_date,
    clean_text,
    exact_money,
    half_up_mean,
    money_total,
    month_start,
    percent_change,
    ratio_half_up,
    run_time,
    strict_date,
    utc_date,
)

__all__ = [
    "as_date",
    "clean_text",
    "exact_money",
    "half_up_mean",
    "money_total",
    "month_start",
    "percent_change",
    "ratio_half_up",
    "run_time",
    "strict_date",
    "utc_date",
]
