"""Readers and writers: Parquet tables, the raw feed, JDBC stores and sinks."""
