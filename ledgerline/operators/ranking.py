"""Top-k reports and distributed ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import hour_label


def top_customers(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most rows, ties by customer id; ``rank`` 1..k.

    The sort-with-limit runs as a distributed top-k (each task keeps its best
    ``k``), and only ``k`` rows are ranked at the end.
    """
    counts = silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("txn_count"))
    best = counts.orderBy(F.desc("txn_count"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("txn_count"), F.asc("customer_id"))
    return best.select(F.row_number().over(order).alias("rank"), "customer_id", "txn_count")


def hourly_top_customers(timed: DataFrame, k: int = 3) -> DataFrame:
    """For every hour, the ``k`` customers with the most rows (ties by customer id)."""
    counts = timed.groupBy(hour_label("event_time").alias("event_hour"), "customer_id").agg(
        F.count(F.lit(1)).alias("no_of_txn")
    )
    order = Window.partitionBy("event_hour").orderBy(F.desc("no_of_txn"), F.asc("customer_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("event_hour", "rank", "customer_id", "no_of_txn")
    )


def global_row_number(df: DataFrame, bucket: Column, order: list[Column], out: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without sending every row to one task.

    ``bucket`` must be a coarse key that is monotone in ``order`` (for example
    the hour of a timestamp or of a file name). Rows are numbered inside their
    bucket, and each bucket's offset comes from a running total over the
    per-bucket counts, whose size is the number of buckets.
    """
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return (
        local.join(offsets, "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )
