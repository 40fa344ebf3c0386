"""Listings of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every file under ``root`` (recursively) matching ``glob``: path, size, modification
    time and the name of its parent folder. File contents are never read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.withColumn("folder", F.element_at(F.split("path", "/"), -2))


def file_inventory(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landing file, hourly (landing rows) and daily (raw lines), with its bucket and data rows."""
    hourly = landing.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("data_rows"))
    daily = lines.groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_rows")
    )
    both = hourly.select("file_name", F.lit("hourly").alias("kind"), "data_rows").unionByName(
        daily.select("file_name", F.lit("daily").alias("kind"), "data_rows")
    )
    return both.select("file_name", "kind", F.substring_index("file_name", "_", 1).alias("bucket"), "data_rows")
