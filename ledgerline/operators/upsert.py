"""Additive merge of per-batch counts into stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def additive_upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: tuple[str, ...] = ("customer_id", "event_hour"),
    value: str = "no_of_txn",
) -> DataFrame:
    """Add ``updates`` into ``target``: a matching key sums both counts, a new key is inserted.

    Keys match null-safely, so rows without a valid hour merge into one
    null-hour row per customer instead of piling up. Adding per-batch counts
    (never running totals) keeps the result right when a key spreads over
    many batches.
    """
    t = target.select(*keys, F.col(value).alias("_t"))
    s = updates.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(value).alias("_s"))
    cond = [t[k].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    return t.join(s, cond, "full").select(
        *[F.coalesce(t[k], s[f"_s_{k}"]).alias(k) for k in keys],
        (F.coalesce(F.col("_t"), F.lit(0)) + F.coalesce(F.col("_s"), F.lit(0))).cast("long").alias(value),
    )
