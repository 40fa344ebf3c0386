"""Reading the pipeline's Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import event_time
from ledgerline.operators.cleanse import require_keys, silver_cleanse


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the hourly landing files as read from CSV (``txn_landing``)."""
    return read_table(spark, tables_dir, "txn_landing")


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows taken through the silver cleanse (keys required, time typed)."""
    return silver_cleanse(landing_rows(spark, tables_dir))


def keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows with both keys, event time typed, file columns kept."""
    return require_keys(landing_rows(spark, tables_dir)).withColumn("event_time", event_time("event_time"))


def timed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rows whose event time is valid."""
    return keyed_rows(spark, tables_dir).where(F.col("event_time").isNotNull())
