"""Scans and sinks: Parquet tables, landing CSV lines and files, source JSON records."""
