"""Trailing one-hour counts per customer, exact and safe under key skew.

The count for a row at time ``t`` is the number of rows of the same customer
in ``(t - 1 hour, t]``. A window partitioned by customer alone would send all
rows of a hot customer (which may hold a third of all rows) to one task, so the
work is split by fixed time slots (default one minute):

* the full slots strictly inside the hour are summed from per-(customer, slot)
  counts, which are small because they are pre-aggregated;
* the two partial slots at the edges are counted row by row inside the
  (customer, slot) partition of the row: its own slot up to ``t``, and the
  slot one hour earlier (shipped there as shifted context rows) after
  ``t - 1 hour``.

Each row is shuffled twice (once as itself, once as context) and the largest
partition is one customer's rows in one slot, however big the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLOT = "_slot"
_POS = "_pos"
_OWN = "_own"


def trailing_counts(
    rows: DataFrame,
    key: str = "customer_id",
    ts: str = "event_time",
    width_seconds: int = 3600,
    slot_seconds: int = 60,
    out: str = "trailing_count",
) -> DataFrame:
    """Add ``out`` = rows of the same ``key`` with time in ``(ts - width, ts]``.

    Rows with a null ``ts`` must be filtered out by the caller. Ties and exact
    repeats all count, the row itself included.
    """
    if width_seconds % slot_seconds:
        raise ValueError("width_seconds must be a multiple of slot_seconds")
    slot_us = slot_seconds * 1_000_000
    width_us = width_seconds * 1_000_000
    slots_per_width = width_seconds // slot_seconds

    t_us = F.unix_micros(ts)
    own = rows.withColumn(_POS, t_us).withColumn(_SLOT, F.floor(F.col(_POS) / F.lit(slot_us)))

    # Rows of slot s are context for slot s + k, shifted one width later so that
    # "time > t - width" becomes "shifted time > t".
    context = own.select(
        key,
        (F.col(_SLOT) + F.lit(slots_per_width)).alias(_SLOT),
        (F.col(_POS) + F.lit(width_us)).alias(_POS),
        F.lit(False).alias(_OWN),
    )
    payload = [c for c in own.columns if c not in (key, _SLOT, _POS)]
    mixed = own.withColumn(_OWN, F.lit(True)).unionByName(context, allowMissingColumns=True)

    part = Window.partitionBy(key, _SLOT)
    upto = part.orderBy(_POS).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = part.orderBy(_POS).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_own = F.col(_OWN).cast("long")
    edges = (
        mixed.withColumn("_own_upto", F.sum(is_own).over(upto))
        .withColumn("_ctx_upto", F.sum(1 - is_own).over(upto))
        .withColumn("_ctx_all", F.sum(1 - is_own).over(whole))
        .where(F.col(_OWN))
        .withColumn("_edge", F.col("_own_upto") + F.col("_ctx_all") - F.col("_ctx_upto"))
    )

    # Full slots s-k+1 .. s-1 from per-slot counts (bounded by the time span per key).
    per_slot = own.groupBy(key, _SLOT).agg(F.count(F.lit(1)).alias("_n"))
    inner = Window.partitionBy(key).orderBy(_SLOT).rangeBetween(-(slots_per_width - 1), -1)
    middle = per_slot.select(key, _SLOT, F.coalesce(F.sum("_n").over(inner), F.lit(0)).alias("_middle"))

    return (
        edges.join(middle, [key, _SLOT], "left")
        .select(
            key,
            *payload,
            (F.col("_edge") + F.coalesce(F.col("_middle"), F.lit(0))).cast("long").alias(out),
        )
    )


def trailing_hour_flags(counted: DataFrame, threshold: int, key: str = "customer_id") -> DataFrame:
    """Per key with at least one row whose trailing count exceeds the threshold:
    how many such rows, the highest count and the first time it happened."""
    if threshold < 0:
        raise ValueError("threshold must be non-negative")
    return (
        counted.where(F.col("trailing_count") > F.lit(threshold))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("flagged_rows"),
            F.max("trailing_count").alias("max_trailing"),
            F.min("event_time").alias("first_flagged_at"),
        )
    )
