import datetime as dt

from rxcast import schemas

RAW = schemas.RAW_COLUMNS
T0 = dt.datetime(2023, 1, 20, 6, 30, tzinfo=dt.timezone.utc)


def sale(**over):
    """One landed sale row, made up for the tests; keyword arguments override fields."""
    row = {
        "record_id": "c41f-77", "sale_date": "2023-01-17", "product": "NOVIPAX", "category": "DERMAL",
        "subject_area": "CLINICS", "sales_team": "COAST", "zip_code": "00731", "account_id": "ACC00009130",
        "units_sold": 8, "sales_amount": 46.25, "revenue": 351.6, "region": "OR", "rep_id": "REP000381",
        "source_file": "clinics_0120.csv", "received_at": T0,
    }
    row.update(over)
    return tuple(row[c] for c in schemas.SALES_COLUMNS)


def sales_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.SALES_SCHEMA)
