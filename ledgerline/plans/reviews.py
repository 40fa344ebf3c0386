"""Jobs that bring analyst verdicts, thresholds, sketches and samples together with the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import hour_label
from ledgerline.operators import counts, model, reviews, sketches, trailing
from ledgerline.plans.sqltext import HOUR, KEYED, TIMED
from ledgerline.session import configure_for_scale, new_work_dir, use_utc
from ledgerline.sources.tables import read_table, silver_rows, timed_rows
from ledgerline.streaming.versioned import FileSystem

THRESHOLD = 1


def _prepare(spark: SparkSession) -> SparkSession:
    return configure_for_scale(use_utc(spark))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = silver_rows(spark, tables_dir).where(F.col("event_time").isNotNull())
    hour_counts = counts.hourly_txn_counts(timed)
    return reviews.labelled_hours(read_table(spark, tables_dir, "fraud_reviews"), hour_counts)


REVIEW_LABELS_CURRENT_SQL = """
SELECT customer_id, event_hour, arg_max(review_id, (opened_at, review_id)) AS review_id,
       arg_max(outcome, (opened_at, review_id)) AS outcome, max(opened_at) AS opened_at,
       arg_max(closed_at, (opened_at, review_id)) AS closed_at, count(*) AS reviews
FROM fraud_reviews GROUP BY 1, 2
"""


def review_labels_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current verdict per customer-hour: the latest review wins."""
    _prepare(spark)
    return reviews.current_reviews(read_table(spark, tables_dir, "fraud_reviews"))


_LABELLED = f"""{TIMED},
c AS (SELECT customer_id, {HOUR} AS event_hour, count(*) AS n FROM timed GROUP BY 1, 2),
v AS (SELECT customer_id, event_hour, arg_max(outcome, (opened_at, review_id)) AS outcome
      FROM fraud_reviews GROUP BY 1, 2),
lab AS (SELECT v.outcome = 'fraud' AS is_fraud, coalesce(c.n, 0) AS n
        FROM v LEFT JOIN c USING (customer_id, event_hour) WHERE v.outcome IS NOT NULL)"""

FLAG_REVIEW_PRECISION_SQL = f"""
WITH {_LABELLED},
s AS (SELECT count(*) AS labelled, count(*) FILTER (WHERE n > {THRESHOLD}) AS flagged,
             count(*) FILTER (WHERE n > {THRESHOLD} AND is_fraud) AS flagged_fraud,
             count(*) FILTER (WHERE n <= {THRESHOLD} AND is_fraud) AS unflagged_fraud FROM lab)
SELECT labelled, flagged, flagged_fraud, unflagged_fraud,
       CASE WHEN flagged <> 0 THEN flagged_fraud / flagged END AS precision,
       CASE WHEN flagged_fraud + unflagged_fraud <> 0 THEN flagged_fraud / (flagged_fraud + unflagged_fraud) END
         AS recall
FROM s
"""


def flag_review_precision(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """How well the hourly-count flags match the analysts' current verdicts."""
    _prepare(spark)
    return reviews.flag_precision(_labelled(spark, tables_dir), threshold)


FRAUD_THRESHOLD_FIT_SQL = f"""
WITH {_LABELLED},
t AS (SELECT unnest(range(0, (SELECT max(n) FROM lab) + 1)) AS t),
m AS (
  SELECT t.t, count(*) FILTER (WHERE lab.n > t.t AND is_fraud) AS tp,
         count(*) FILTER (WHERE lab.n > t.t AND NOT is_fraud) AS fp,
         count(*) FILTER (WHERE lab.n <= t.t AND is_fraud) AS fn
  FROM t, lab GROUP BY t.t
),
s AS (SELECT t, CASE WHEN 2 * tp + fp + fn <> 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
             CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall FROM m),
b AS (SELECT * FROM s WHERE f1 IS NOT NULL ORDER BY f1 DESC, t LIMIT 1),
k AS (SELECT count(*) AS labelled, count(*) FILTER (WHERE is_fraud) AS frauds FROM lab)
SELECT CASE WHEN k.frauds > 0 THEN b.t END AS threshold, CASE WHEN k.frauds > 0 THEN b.f1 END AS f1,
       CASE WHEN k.frauds > 0 THEN b.precision END AS precision,
       CASE WHEN k.frauds > 0 THEN b.recall END AS recall, k.labelled
FROM k LEFT JOIN b ON true
"""


def fraud_threshold_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly-count threshold that best separates confirmed fraud hours from legitimate ones."""
    _prepare(spark)
    return reviews.fit_threshold(_labelled(spark, tables_dir))


def fraud_score_model(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Train a fraud-likelihood model on labelled customer-hours and score every customer-hour.

    Features: count, amount moved, largest amount, overdrafts, cross-border
    share and the highest trailing one-hour count. Output: the features,
    ``label`` (1 fraud, 0 legit, null unlabelled) and ``fraud_score``. The
    features are stored first, as training reads them several times.
    """
    _prepare(spark)
    timed = timed_rows(spark, tables_dir)
    rows = timed.select("customer_id", "event_time")
    peak = trailing.trailing_counts(rows).groupBy(
        "customer_id", hour_label("event_time").alias("event_hour")
    ).agg(F.max("trailing_count").alias("trailing_max"))
    features = new_work_dir(spark, "hour-features")
    model.hour_features(timed, peak).write.parquet(features)
    hours = spark.read.parquet(features)
    verdicts = reviews.current_reviews(read_table(spark, tables_dir, "fraud_reviews")).where(
        F.col("outcome").isNotNull()
    ).select("customer_id", "event_hour", (F.col("outcome") == "fraud").cast("double").alias("label"))
    labelled = verdicts.join(hours, ["customer_id", "event_hour"], "left").fillna(0.0, model.FEATURES)
    fitted = model.fit_fraud_model(labelled)
    every = hours.join(verdicts, ["customer_id", "event_hour"], "left")
    return model.score(fitted, every)



def approx_hourly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active customers per hour, estimated within about 1% (standard deviation)."""
    _prepare(spark)
    timed = silver_rows(spark, tables_dir).where(F.col("event_time").isNotNull())
    return sketches.approx_hourly_active_customers(timed)


def active_customers_by_span(spark: SparkSession, tables_dir: str, hours: int = 24, summaries: str | None = None) -> DataFrame:
    """Distinct active customers in every span of hours, from summaries stored per hour.

    With ``summaries``, the folder that an earlier run has filled answers
    without reading the transactions again; else a new one is written.
    """
    _prepare(spark)
    target = summaries or new_work_dir(spark, "hourly-customers")
    if not FileSystem(spark, target).exists(f"{target}/_SUCCESS"):
        sketches.hourly_customer_summaries(silver_rows(spark, tables_dir)).write.parquet(target)
    return sketches.active_customers_by_span(spark.read.parquet(target), hours)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of customer-hour counts, for choosing a fraud threshold."""
    _prepare(spark)
    return sketches.approx_count_quantiles(counts.hourly_txn_counts(silver_rows(spark, tables_dir)))


APPROX_HEAVY_CUSTOMERS_SQL = f"""
WITH {KEYED}
SELECT customer_id, count(*)::DOUBLE AS est_count FROM keyed GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM keyed)
"""


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that each account for at least one percent of all transactions."""
    _prepare(spark)
    return sketches.heavy_customers(silver_rows(spark, tables_dir))


def sampled_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five uniformly drawn transactions from every hour, for manual audit."""
    _prepare(spark)
    return sketches.sample_per_hour(timed_rows(spark, tables_dir))
