"""Readers and writers: delivered CSV exports, the Parquet warehouse, JDBC export and ad-hoc SQL."""
