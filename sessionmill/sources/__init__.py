"""Data sources and sinks: log files, Parquet datasets, catalog tables and outputs."""
