"""Readers and writers: Parquet tables, JDBC, the ad-click stream and stored result tables."""
