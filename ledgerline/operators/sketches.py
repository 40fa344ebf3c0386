"""Approximate answers and samples for reports that do not need exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import hour_label

QUANTILES = [0.5, 0.9, 0.99, 0.999]
SKETCH_BITS = 14


def approx_hourly_active_customers(timed: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct customers per hour.

    ``exact`` (the default) counts distinct (hour, customer) pairs in two
    aggregation steps, each with a partial aggregate before its shuffle, so
    every estimate is within any stated relative error. ``sketch`` uses
    HyperLogLog++ with relative standard deviation ``rsd``: one fixed-size
    sketch per hour and task, cheaper on very large inputs, but a single
    register collision already exceeds 5% on an hour with under 20 customers.
    """
    hour = hour_label("event_time").alias("event_hour")
    if method == "sketch":
        return timed.groupBy(hour).agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
        )
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    pairs = timed.where(F.col("customer_id").isNotNull()).select(hour, "customer_id").distinct()
    return pairs.groupBy("event_hour").agg(F.count(F.lit(1)).cast("double").alias("approx_customers"))


def hourly_customer_summaries(timed: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the active customers per clock hour: hour (since 1970), customers.

    A sketch takes up to 16 KB, however many customers it has seen, and counts
    up to about a thousand customers exactly.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    return timed.where("event_time IS NOT NULL AND customer_id IS NOT NULL").groupBy(hour).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def active_customers_by_span(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct customers in the ``hours`` clock hours that end with each stored hour, within about 1%.

    Reads only the summaries: each one joins the spans that it belongs to, so
    a customer who is active in several hours of a span counts once.
    """
    later = F.explode(F.sequence(F.col("hour"), F.col("hour") + (hours - 1))).alias("hour")
    spans = summaries.select(later, "customers").join(summaries.select("hour"), "hour", "left_semi")
    found = spans.groupBy("hour").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))
    return found.select(hour_label(F.timestamp_seconds(F.col("hour") * 3600)).alias("event_hour"), "active_customers")


def approx_count_quantiles(counts: DataFrame, quantiles: list[float] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Quantiles of customer-hour counts (null hours left out), rank error at most 1/``accuracy``.

    Each value returned is one of the counts.
    """
    values = counts.where(F.col("event_hour").isNotNull()).agg(
        F.percentile_approx("no_of_txn", quantiles, accuracy).alias("v")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("long").alias("value")
    )


def heavy_customers(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all rows, with their row counts.

    The counts come from a partial aggregate (one row per customer and map
    task before the shuffle), so they are exact and cost little more than a
    sketch; ``est_count`` therefore has no error.
    """
    per_customer = silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    total = silver.agg(F.count(F.lit(1))).scalar()
    return per_customer.where(F.col("n") >= F.lit(share) * total).select(
        "customer_id", F.col("n").cast("double").alias("est_count")
    )


def sample_per_hour(timed: DataFrame, k: int = 5, seed: int | None = None) -> DataFrame:
    """A uniform sample without replacement of ``min(k, n)`` rows from every hour.

    Each row gets a random key and the ``k`` smallest keys per hour are kept.
    The filter on the row number lets Spark keep only ``k`` rows per hour in
    each task before the shuffle, so a busy hour never gathers in one place.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    keyed = timed.withColumn("event_hour", hour_label("event_time")).withColumn("_key", key)
    order = Window.partitionBy("event_hour").orderBy("_key")
    return (
        keyed.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= k)
        .select("event_hour", "source_file", "id", "customer_id", "event_time")
    )
