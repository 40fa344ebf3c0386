"""A site's tables under names in Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.recovery.backup import TRACKER_ROW_SCHEMA
from ledgerline.schemas import with_version
from ledgerline.streaming.site import TABLE_SCHEMAS, Site

# Declared columns of each table that is read by name, in order.
DECLARED = {
    "bronze_txn": StructType([f for f in schemas.BRONZE_SCHEMA.fields if f.name != "source_file"]),
    "silver_txn": schemas.SILVER_SCHEMA,
    "gold_txn_live": schemas.GOLD_LIVE_SCHEMA,
    "gold_txn_window": schemas.GOLD_WINDOW_SCHEMA,
    "offset_tracker": schemas.TRACKER_SCHEMA,
}
"""Live gold's stored rows are what single batches add; by name it shows the totals."""
STORED = "_rows"


def declare_by_name(spark: SparkSession, site: Site, database: str) -> None:
    """Create what is missing of the site's tables, and make each readable as ``database.name``.

    Existing tables keep their rows. A table over the site's folder holds all
    versions (``name_rows``); a view of the plain name has the declared columns.
    """
    site.declare_tables(spark)
    site.table(spark, "bronze_txn").fs.mkdirs(site.tracker)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, declared in DECLARED.items():
        stored = with_version(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else TRACKER_ROW_SCHEMA
        if not spark.catalog.tableExists(f"{database}.{name}{STORED}"):
            place = f"{site.tables}/{name}"
            spark.catalog.createTable(f"{database}.{name}{STORED}", path=place, source="parquet", schema=stored)
        columns = ", ".join(f"`{x}`" for x in declared.names)
        rows = f"SELECT {columns} FROM {database}.{name}{STORED}"
        if name == "gold_txn_live":
            rows = f"SELECT customer_id, event_hour, sum(no_of_txn) AS no_of_txn FROM {database}.{name}{STORED} GROUP BY ALL"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {rows}")


def read_by_name(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A declared table with everything committed so far; Spark otherwise remembers an earlier list of its files."""
    spark.catalog.refreshTable(f"{database}.{name}{STORED}")
    return spark.table(f"{database}.{name}")


def filled_columns(spark: SparkSession, database: str) -> DataFrame:
    """Every declared column with its place, type and number of non-null values, each table read once by name."""
    out = None
    for name in DECLARED:
        table = read_by_name(spark, database, name)
        fields = table.schema.fields
        counts = table.selectExpr(*[f"count(`{f.name}`) AS c{i}" for i, f in enumerate(fields)])
        entries = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields))
        listed = counts.selectExpr(f"stack({len(fields)}, {entries}) AS (position, column_name, data_type, filled)")
        listed = listed.selectExpr(f"'{name}' AS table_name", "*")
        out = listed if out is None else out.unionByName(listed)
    return out
