"""Readers and writers: Parquet tables, text logs, CSV and message topics."""
