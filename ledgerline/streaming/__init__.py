"""Versioned Parquet tables and the restart-safe streams of the pipeline layers."""
