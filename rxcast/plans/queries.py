"""Named queries over the delivered tables.

Each function takes a session and the folder holding the delivered Parquet tables and
returns a lazy DataFrame. Unless stated otherwise, reports are computed from silver
with ``as_of`` pinned to 2025-01-01 so that results do not depend on the clock.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcast import schemas
from rxcast.operators import cleaning, explain, forecast, history, marts, product_names, reconcile, recovery, reports, synthetic
from rxcast.plans import catch_up, jobs, mart_refresh
from rxcast.session import read_table, work_dir
from rxcast.sources import csv_files

AS_OF = _dt.date(2025, 1, 1)
# Fixed run time stamped on silver rows by the report queries.
RUN_AT = _dt.datetime(2025, 1, 1, 6, 0, tzinfo=_dt.timezone.utc)


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rx_sales")


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.silver_clean(sales(spark, base_dir), as_of=AS_OF, at=RUN_AT)


def silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid, standardised row per record, first delivered version."""
    return silver(spark, base_dir)


def silver_clean_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """silver_clean that fails on any malformed present sale date."""
    return cleaning.silver_clean(sales(spark, base_dir), as_of=AS_OF, at=RUN_AT, strict=True)


def silver_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows silver does not keep, with the first rule that removed each."""
    return cleaning.silver_rejects(sales(spark, base_dir), as_of=AS_OF)


def dedupe_sale_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivered raw row per record id, before any other cleaning."""
    return cleaning.dedupe_sale_records(sales(spark, base_dir))


def product_monthly_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.product_monthly_mart(silver(spark, base_dir))


def team_monthly_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.team_monthly_mart(silver(spark, base_dir))


def product_quarterly_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.product_quarterly_mart(silver(spark, base_dir))


def team_revenue_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.team_revenue_change(team_monthly_mart(spark, base_dir))


def region_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.region_monthly_revenue(silver(spark, base_dir))


def zip_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.zip_monthly_revenue(silver(spark, base_dir))


def account_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.account_monthly_revenue(silver(spark, base_dir))


def rep_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.rep_monthly_revenue(silver(spark, base_dir))


# --- reports -----------------------------------------------------------------

def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_catalog")


def domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "domain_values")


def approx_distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_accounts(silver(spark, base_dir))


def approx_unit_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_unit_price_quantiles(silver(spark, base_dir))


def catalog_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.catalog_mismatches(silver(spark, base_dir), catalog(spark, base_dir))


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.domain_violations(silver(spark, base_dir), domains(spark, base_dir))


def duplicate_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_record_report(sales(spark, base_dir))


def late_arrivals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_arrivals_by_month(sales(spark, base_dir))


def mart_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    s = silver(spark, base_dir)
    return reports.mart_reconciliation(s, marts.product_monthly_mart(s), marts.team_monthly_mart(s))


def new_accounts_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.new_accounts_per_month(silver(spark, base_dir))


def product_category_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_category_conflicts(silver(spark, base_dir))


def product_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_revenue_share(silver(spark, base_dir))


def product_rolling_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_rolling_revenue(silver(spark, base_dir))


def product_yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_yoy_change(silver(spark, base_dir))


def product_ytd_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_ytd_revenue(silver(spark, base_dir))


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.raw_column_profile(sales(spark, base_dir))


def top_accounts_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_accounts_per_product(silver(spark, base_dir))


def top_products_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_products_per_month(product_monthly_mart(spark, base_dir))


def series_missing_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.series_missing_months(product_monthly_mart(spark, base_dir))


def mart_first_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mart_first_rows(product_monthly_mart(spark, base_dir), n=5)


def correction_impact_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = cleaning.first_and_latest_tagged(sales(spark, base_dir), as_of=AS_OF, at=RUN_AT)
    return reports.correction_impact_tagged(tagged)


# --- series and forecasts ------------------------------------------------------

def product_monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.monthly_series(product_monthly_mart(spark, base_dir))


def series_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.series_lengths(product_monthly_series(spark, base_dir))


def forecast_horizon_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.horizon_dates(product_monthly_series(spark, base_dir))


def seasonal_linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.seasonal_linear_forecast(product_monthly_series(spark, base_dir))


def product_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.additive_forecast(product_monthly_series(spark, base_dir))


def latest_forecast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_rows(product_revenue_forecast(spark, base_dir), ["product"], "date", 8)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.backtest(product_monthly_series(spark, base_dir))


def product_region_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    series = forecast.revenue_series(silver(spark, base_dir), ["product", "region"])
    return forecast.additive_forecast(series, ["product", "region"])


# --- ingest, layers, export ---------------------------------------------------------

def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def export_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw sales table written as headered CSV part files and read back."""
    path = f"{work_dir(spark, 'export_sales_csv')}/rx_sales_csv"
    csv_files.write_csv(sales(spark, base_dir), path)
    return csv_files.read_csv(spark, path, schemas.SALES_SCHEMA)


def publish_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product forecast published under a key and read back from the store."""
    base = work_dir(spark, "publish_forecast")
    csv_files.publish(product_revenue_forecast(spark, base_dir), base, jobs.FORECAST_KEY)
    return csv_files.read_published(spark, base, jobs.FORECAST_KEY, schemas.FORECAST_SCHEMA)


def daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily job over the delivered files, returning each stage's row count."""
    return jobs.daily_run(spark, feed_lines(spark, base_dir), work_dir(spark, "daily_run"),
                          as_of=AS_OF, at=RUN_AT)


def synthetic_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """10,000 reproducible synthetic raw sale rows drawn from the catalog and value lists."""
    return synthetic.generate_sales(spark, catalog(spark, base_dir), domains(spark, base_dir),
                                    n=10_000, seed=42)


def account_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the revenue share of the largest account and of the ten largest."""
    return reports.account_concentration(silver(spark, base_dir))


def product_region_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-six-months holdout score of the forecast model on every product and region series."""
    series = forecast.revenue_series(silver(spark, base_dir), ["product", "region"])
    return forecast.backtest(series, ["product", "region"])


def chosen_products_forecast(spark: SparkSession, base_dir: str,
                             products: Sequence[str] = ("ZEPHRALIN", "CÉLORINE", "zephralin", "NO SUCH PRODUCT")) -> DataFrame:
    """The revenue forecast of the named products alone; names match exactly, others give no rows."""
    mart = forecast.select_series(product_monthly_mart(spark, base_dir), "product", products)
    return forecast.additive_forecast(forecast.monthly_series(mart))


def account_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts of each first-purchase month still buy in each later month."""
    return reports.account_cohort_retention(silver(spark, base_dir))


def feed_correction_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each delivered file's rows that a later file corrects."""
    return reports.feed_correction_share(sales(spark, base_dir))


def product_mart_refresh(spark: SparkSession, base_dir: str, cutoff: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """The mart rows that deliveries since ``cutoff`` add or restate in the mart published before."""
    rows, path = sales(spark, base_dir), work_dir(spark, "product_mart_refresh")
    landed_before = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    mart_refresh.refresh_product_mart(spark, rows.where(landed_before), path, as_of=AS_OF)
    return mart_refresh.refresh_product_mart(spark, rows.where(~landed_before), path, as_of=AS_OF)


def reconciled_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six months of revenue by product and region, by product and in total, which add up."""
    return reconcile.reconciled_forecast(silver(spark, base_dir))


def generated_sales_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A load test: every stage over as many generated sales as were delivered, 100,000 at least."""
    n = max(sales(spark, base_dir).count(), 100_000)
    return jobs.generated_run(spark, catalog(spark, base_dir), domains(spark, base_dir), work_dir(spark, "generated_sales_run"),
                              n=n, seed=42, as_of=AS_OF, at=RUN_AT)


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each product's and region's change from 2023 to 2024 came from units, how much from price."""
    return explain.revenue_change_drivers(silver(spark, base_dir))


def unfinished_month_estimates(spark: SparkSession, base_dir: str, report_at: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """What every month's revenue will come to once late sales are in, as seen at the start of a month."""
    start = F.lit(f"{report_at} 00:00:00 UTC").cast("timestamp")
    last_day = report_at - _dt.timedelta(days=1)
    received = sales(spark, base_dir).where(F.col("received_at") < start)
    return explain.unfinished_month_estimates(cleaning.silver_clean(received, as_of=last_day, at=RUN_AT), last_day.isoformat())


def forecast_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product's revenue forecast split into long-run trend and yearly season."""
    return forecast.forecast_components(product_monthly_series(spark, base_dir))


def catch_up_run(spark: SparkSession, base_dir: str, first_new: str = "upload_20240701") -> DataFrame:
    """What the files from ``first_new`` on add to every layer that the earlier files built."""
    lines, path = feed_lines(spark, base_dir), work_dir(spark, "catch_up_run")
    catch_up.catch_up_run(spark, lines.where(F.col("file_name") < first_new), path, as_of=AS_OF, at=RUN_AT)
    return catch_up.catch_up_run(spark, lines, path, as_of=AS_OF, at=RUN_AT)
