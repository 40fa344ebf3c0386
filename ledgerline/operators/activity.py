"""Customer and hour summaries.

All of them aggregate to (customer, hour) first and roll that up, so the
largest group after the first shuffle is bounded by the time span rather than
by how many rows a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import hour_label, parse_number


def _customer_hours(timed: DataFrame) -> DataFrame:
    return timed.groupBy("customer_id", hour_label("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(parse_number("amount")).alias("amount_sum"),
    )


def customer_daily_activity(timed: DataFrame) -> DataFrame:
    """Per customer and UTC day: transactions, amount moved, active hours, busiest hour's count."""
    return (
        _customer_hours(timed)
        .groupBy("customer_id", F.substring("event_hour", 1, 10).alias("day"))
        .agg(
            F.sum("n").alias("txn_count"),
            F.sum("amount_sum").alias("amount_sum"),
            F.count(F.lit(1)).alias("active_hours"),
            F.max("n").alias("max_hourly"),
        )
    )


def hourly_type_mix(timed: DataFrame) -> DataFrame:
    """Per hour and kind of transaction (type trimmed and upper-cased): count and amount."""
    return timed.groupBy(
        hour_label("event_time").alias("event_hour"), F.upper(F.trim("type")).alias("kind")
    ).agg(F.count(F.lit(1)).alias("txn_count"), F.sum(parse_number("amount")).alias("amount_sum"))


def customer_rate_baseline(timed: DataFrame) -> DataFrame:
    """Per customer: active hours, total, mean and population spread of hourly counts, busiest hour."""
    hours = _customer_hours(timed)
    return hours.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_hours"),
        F.sum("n").alias("txn_count"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_hourly"),
        F.stddev_pop("n").alias("stddev_hourly"),
        F.max("n").alias("max_hourly"),
    )
