"""Shared steps of the operators: session settings, saved intermediate tables, row filters."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import configure_for_scale, new_work_dir, use_utc

ROWS_PER_BATCH = 1000


def prepared(spark: SparkSession) -> SparkSession:
    """Settings for text columns: small Arrow batches keep a worker's memory bounded."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return configure_for_scale(use_utc(spark))


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that lost executors repeat no earlier step."""
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """The step for ``mapInArrow``, handing freed memory back to the system when a task ends.

    Python workers live on and serve later steps; without this each keeps the
    most memory that any of its tasks has needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def without(rows: DataFrame, dropped: DataFrame, id: str, text: str) -> DataFrame:
    """Rows whose (id, text digest) isn't in ``dropped(id, text_sha256)``; null ids compare as equal."""
    gone = dropped.select(F.col("id").alias("__id"), F.col("text_sha256").alias("__sha"))
    return rows.join(gone, _same(rows, gone, id, text), "left_anti")


def only(rows: DataFrame, wanted: DataFrame, id: str, text: str) -> DataFrame:
    """Rows whose (id, text digest) is in ``wanted(id, text_sha256)``; null ids compare as equal."""
    kept = wanted.select(F.col("id").alias("__id"), F.col("text_sha256").alias("__sha"))
    return rows.join(kept, _same(rows, kept, id, text), "left_semi")


def _same(rows: DataFrame, keys: DataFrame, id: str, text: str):
    return rows[id].eqNullSafe(keys["__id"]) & (F.sha2(F.coalesce(rows[text], F.lit("")), 256) == keys["__sha"])
