"""rxcast: drug-sales ingest, cleaning, monthly marts and revenue forecasting on Spark.

Every step is a DataFrame -> DataFrame function so that Catalyst sees one plan per
output; layer reads and writes live in :mod:`rxcast.sources` and the composite jobs
in :mod:`rxcast.plans`.
"""

__version__ = "1.0.0"
