"""Sources and sinks: delivered CSV feeds, Parquet layers, CSV export and publishing."""
