"""Analyst reviews of customer-hours, and how well count thresholds match them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["customer_id", "event_hour"]


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Per customer-hour: the latest review (latest opened_at, ties to the higher review id) and
    how many reviews the hour had. A partial aggregate, so much-reviewed hours stay cheap."""
    latest = F.max_by(
        F.struct("review_id", "outcome", "opened_at", "closed_at"), F.struct("opened_at", "review_id")
    )
    agg = reviews.groupBy(*KEYS).agg(latest.alias("_r"), F.count(F.lit(1)).alias("reviews"))
    return agg.select(
        *KEYS, "_r.review_id", "_r.outcome", "_r.opened_at", "_r.closed_at", "reviews"
    )


def labelled_hours(reviews: DataFrame, counts: DataFrame) -> DataFrame:
    """Hours with a current verdict, with their hourly count (0 when the hour has no rows).

    ``counts`` holds (customer_id, event_hour, no_of_txn). The labelled keys
    are few next to all counts, so only counts of those keys are looked up.
    """
    verdicts = current_reviews(reviews).where(F.col("outcome").isNotNull()).select(
        *KEYS, (F.col("outcome") == "fraud").alias("is_fraud")
    )
    return verdicts.join(counts, KEYS, "left").select(
        *KEYS, "is_fraud", F.coalesce("no_of_txn", F.lit(0)).cast("long").alias("no_of_txn")
    )


def _ratio(num, den):
    return F.when(den != 0, num / den)


def flag_precision(labelled: DataFrame, threshold: int) -> DataFrame:
    """One row: how the flags ``no_of_txn > threshold`` match the verdicts."""
    flagged = F.col("no_of_txn") > F.lit(threshold)
    fraud = F.col("is_fraud")
    row = labelled.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & fraud).alias("flagged_fraud"),
        F.count_if(~flagged & fraud).alias("unflagged_fraud"),
    )
    return row.select(
        "labelled", "flagged", "flagged_fraud", "unflagged_fraud",
        _ratio(F.col("flagged_fraud").cast("double"), F.col("flagged")).alias("precision"),
        _ratio(F.col("flagged_fraud").cast("double"), F.col("flagged_fraud") + F.col("unflagged_fraud")).alias("recall"),
    )


def fit_threshold(labelled: DataFrame) -> DataFrame:
    """The count threshold with the best F1 against the verdicts (ties to the smallest).

    Predict fraud when ``no_of_txn > t``. Between two counts that occur every
    threshold predicts the same, so 0 and those counts hold the smallest best
    one. The verdicts are read once and reduced to a histogram over them; every
    threshold's confusion counts come from running sums over that histogram,
    so no verdict is ever paired with a threshold.
    """
    hist = labelled.groupBy(F.col("no_of_txn").alias("t")).agg(
        F.count_if("is_fraud").alias("f"), F.count_if(~F.col("is_fraud")).alias("l")
    )
    zero = hist.agg(F.max("t").alias("_m")).where("_m IS NOT NULL").select(
        *[F.lit(0).cast("long").alias(c) for c in ("t", "f", "l")]
    )
    by_t = hist.unionByName(zero).groupBy("t").agg(F.sum("f").alias("f"), F.sum("l").alias("l"))
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    curve = by_t.select(
        "t",
        F.sum("f").over(upto).alias("le_f"),
        F.sum("l").over(upto).alias("le_l"),
        F.sum("f").over(whole).alias("frauds"),
        F.sum("l").over(whole).alias("legits"),
    ).select(
        "t", "frauds", "legits",
        (F.col("frauds") - F.col("le_f")).alias("tp"),
        (F.col("legits") - F.col("le_l")).alias("fp"),
        F.col("le_f").alias("fn"),
    )
    scored = curve.select(
        "t", "frauds", "legits",
        _ratio(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        _ratio(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )
    # One global aggregate always yields one row, also for no verdicts at all.
    best = scored.agg(
        F.max_by(F.struct("t", "f1", "precision", "recall"), F.struct("f1", -F.col("t"))).alias("b"),
        F.max("frauds").alias("frauds"),
        F.max(F.col("frauds") + F.col("legits")).alias("labelled"),
    )
    has_fraud = F.coalesce(F.col("frauds"), F.lit(0)) > 0
    return best.select(
        F.when(has_fraud, F.col("b.t")).alias("threshold"),
        F.when(has_fraud, F.col("b.f1")).alias("f1"),
        F.when(has_fraud, F.col("b.precision")).alias("precision"),
        F.when(has_fraud, F.col("b.recall")).alias("recall"),
        F.coalesce(F.col("labelled"), F.lit(0)).cast("long").alias("labelled"),
    )
