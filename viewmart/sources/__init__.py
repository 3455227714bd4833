"""Readers and writers for daily log files, CSV exports, JDBC databases and Parquet tables."""
