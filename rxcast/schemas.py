"""Declared schemas and column lists of every layer.

Nothing in the library infers a schema: files are always read with one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a delivered sale record, in file order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.StringType()),
    ("sale_date", T.StringType()),
    ("product", T.StringType()),
    ("category", T.StringType()),
    ("subject_area", T.StringType()),
    ("sales_team", T.StringType()),
    ("zip_code", T.StringType()),
    ("account_id", T.StringType()),
    ("units_sold", T.IntegerType()),
    ("sales_amount", T.DoubleType()),
    ("revenue", T.DoubleType()),
    ("region", T.StringType()),
    ("rep_id", T.StringType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Delivery columns carried by the landed sales table.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("received_at", T.TimestampType()),
]

SALES_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS + DELIVERY_FIELDS]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

PIPELINE_VERSION = "1.0.0"

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("pipeline_version", T.StringType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
BRONZE_PARTITIONS = ["category"]


def _silver_fields(delivery: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = []
    for name, dtype in RAW_FIELDS:
        fields.append(T.StructField(name, T.DateType() if name == "sale_date" else dtype, True))
    fields += [T.StructField(n, t, True) for n, t in delivery]
    fields += [
        T.StructField("sale_year", T.IntegerType(), True),
        T.StructField("sale_month", T.IntegerType(), True),
        T.StructField("sale_quarter", T.IntegerType(), True),
        T.StructField("avg_unit_price", T.DoubleType(), True),
        T.StructField("silver_processed_at", T.TimestampType(), True),
    ]
    return T.StructType(fields)


# Silver over the landed sales table keeps its delivery columns.
SILVER_SCHEMA = _silver_fields(DELIVERY_FIELDS)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITIONS = ["category", "sale_year"]

# Columns the silver step standardises (trim spaces, upper-case).
TEXT_COLUMNS = ["product", "category", "subject_area", "sales_team", "region"]
# Columns that must be present for a row to be kept.
REQUIRED_COLUMNS = ["record_id", "sale_date", "product", "category", "revenue"]
# Descriptive columns whose nulls become UNKNOWN.
DEFAULT_FILLS = {
    "region": "UNKNOWN",
    "rep_id": "UNKNOWN",
    "subject_area": "UNKNOWN",
    "sales_team": "UNKNOWN",
}

PRODUCT_MART_SCHEMA = T.StructType(
    [
        T.StructField("sale_year", T.IntegerType(), True),
        T.StructField("sale_month", T.IntegerType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("subject_area", T.StringType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("total_units", T.LongType(), True),
        T.StructField("record_count", T.LongType(), True),
        T.StructField("avg_unit_price", T.DoubleType(), True),
        T.StructField("revenue_rank", T.IntegerType(), True),
        T.StructField("prev_revenue", T.DoubleType(), True),
        T.StructField("revenue_change", T.DoubleType(), True),
    ]
)

TEAM_MART_SCHEMA = T.StructType(
    [
        T.StructField("sale_year", T.IntegerType(), True),
        T.StructField("sale_month", T.IntegerType(), True),
        T.StructField("sales_team", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("total_units", T.LongType(), True),
        T.StructField("record_count", T.LongType(), True),
        T.StructField("avg_unit_price", T.DoubleType(), True),
    ]
)
MART_PARTITIONS = ["category"]

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("forecasted_revenue", T.DoubleType(), True),
        T.StructField("lower_bound", T.DoubleType(), True),
        T.StructField("upper_bound", T.DoubleType(), True),
        T.StructField("product", T.StringType(), True),
    ]
)
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]

# Silver built from the bronze layer keeps bronze's lineage columns instead.
BRONZE_LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ingested_at", T.TimestampType()),
    ("source_file", T.StringType()),
    ("pipeline_version", T.StringType()),
]
SILVER_FROM_BRONZE_SCHEMA = _silver_fields(BRONZE_LINEAGE_FIELDS)
