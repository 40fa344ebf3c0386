"""Per-customer transaction counts: the fraud signal.

Every count here is a hash aggregate on (customer, bucket). Spark computes a
partial aggregate before the shuffle, so a customer holding a large share of
all rows costs one small row per map task and bucket, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import hour_label

WINDOW = "60 minutes"


def with_event_hour(silver: DataFrame) -> DataFrame:
    """Add ``event_hour`` (``yyyy-MM-dd-HH`` in UTC; null when the time is null)."""
    return silver.withColumn("event_hour", hour_label("event_time"))


def hourly_txn_counts(silver: DataFrame) -> DataFrame:
    """``no_of_txn`` per customer and clock hour.

    Rows without a valid time form one null-hour group per customer, so the
    counts always add up to the number of silver rows.
    """
    return (
        silver.select("customer_id", hour_label("event_time").alias("event_hour"))
        .groupBy("customer_id", "event_hour")
        .agg(F.count(F.lit(1)).alias("no_of_txn"))
    )


def fraud_flags(counts: DataFrame, threshold: int) -> DataFrame:
    """Customer-hours whose count is above the threshold (null hours never flag)."""
    if threshold < 0:
        raise ValueError("threshold must be non-negative")
    return counts.where(F.col("event_hour").isNotNull() & (F.col("no_of_txn") > F.lit(threshold)))


def tumbling_counts(silver: DataFrame, size: str = WINDOW) -> DataFrame:
    """Count per customer per tumbling event-time window, as ``(start_time, customer_id, no_of_txn)``.

    Rows without a time fall out (``window`` drops nulls). This is the same
    expression the watermarked stream uses, without the lateness rule.
    """
    return (
        silver.groupBy(F.window("event_time", size), "customer_id")
        .agg(F.count(F.lit(1)).alias("no_of_txn"))
        .select(F.col("window.start").alias("start_time"), "customer_id", "no_of_txn")
    )


def latest_time(silver: DataFrame) -> Column:
    """The latest event time of the input, as a scalar subquery."""
    return silver.agg(F.max("event_time")).scalar()


def closed_windows(windows: DataFrame, latest: Column, lateness_minutes: int = 60, size_minutes: int = 60) -> DataFrame:
    """Windows whose end is at or before the watermark ``latest - lateness``."""
    end = F.col("start_time") + F.make_dt_interval(mins=F.lit(size_minutes))
    watermark = latest - F.make_dt_interval(mins=F.lit(lateness_minutes))
    return windows.where(end <= watermark)


def window_flags(silver: DataFrame, threshold: int) -> DataFrame:
    """Closed 60-minute windows in which a customer's count exceeds the threshold.

    The latest event time is a scalar subquery over the input (one column,
    no shuffle); the closed-window condition is on a grouping key, so Spark
    applies it before the aggregation.
    """
    if threshold < 0:
        raise ValueError("threshold must be non-negative")
    timed = silver.where(F.col("event_time").isNotNull())
    return closed_windows(tumbling_counts(timed), latest_time(timed)).where(
        F.col("no_of_txn") > F.lit(threshold)
    )


def overdraft_hours(silver: DataFrame) -> DataFrame:
    """Per customer-hour with at least one unauthorised overdraft: overdrafts and all rows."""
    flag = F.trim("isUnauthorizedOverdraft")
    is_overdraft = (flag == "1") | (F.lower(flag) == "true")
    return (
        silver.where(F.col("event_time").isNotNull())
        .groupBy("customer_id", hour_label("event_time").alias("event_hour"))
        .agg(
            F.count_if(F.coalesce(is_overdraft, F.lit(False))).alias("overdrafts"),
            F.count(F.lit(1)).alias("no_of_txn"),
        )
        .where(F.col("overdrafts") > 0)
    )


def cross_border_counts(silver: DataFrame) -> DataFrame:
    """Per customer-hour: transactions whose sender and receiver countries differ."""
    orig = F.upper(F.trim("countryOrig"))
    dest = F.upper(F.trim("countryDest"))
    cross = orig.isNotNull() & dest.isNotNull() & (orig != dest)
    return (
        silver.where(F.col("event_time").isNotNull() & cross)
        .groupBy("customer_id", hour_label("event_time").alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("cross_border"))
    )
