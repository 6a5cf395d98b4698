"""Data sources and sinks: table definitions, landed CSV files and the Parquet warehouse."""
