"""Sinks: Parquet-backed catalog tables, file exports and intermediate results in shared storage."""
