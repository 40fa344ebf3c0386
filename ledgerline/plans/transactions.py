"""Jobs over the landing rows (``txn_landing``): cleansing, counts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import event_time
from ledgerline.operators import activity, buckets, cleanse, counts, lateness, quality, ranking, trailing
from ledgerline.recovery import cursor as cursor_ops
from ledgerline.plans.sqltext import HOUR, KEYED, TIMED, is_num, num, ts
from ledgerline.session import configure_for_scale, new_work_dir, use_utc
from ledgerline.sources.tables import landing_rows, silver_rows, timed_rows

FRAUD_THRESHOLD = 1


def _prepare(spark: SparkSession) -> SparkSession:
    return configure_for_scale(use_utc(spark))


# -- cleanse --------------------------------------------------------------------

PARSE_EVENT_TIME_SQL = f"""
SELECT source_file, id, event_time AS event_time_text, {ts()} AS event_time FROM txn_landing
"""


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing row's event-time text and its strict UTC reading."""
    _prepare(spark)
    return landing_rows(spark, tables_dir).select(
        "source_file", "id", F.col("event_time").alias("event_time_text"), event_time("event_time").alias("event_time")
    )


BALANCE_CHANGES_SQL = f"""
SELECT source_file, id,
       {num('newBalanceOrig')} - {num('oldBalanceOrig')} AS diffOrig,
       {num('newBalanceDest')} - {num('oldBalanceDest')} AS diffDest
FROM txn_landing
"""


def balance_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing row's sender and receiver balance change."""
    _prepare(spark)
    return cleanse.balance_changes(landing_rows(spark, tables_dir)).select("source_file", "id", "diffOrig", "diffDest")


REQUIRE_KEYS_SQL = "SELECT * FROM txn_landing WHERE id IS NOT NULL AND customer_id IS NOT NULL"


def require_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that have both a transaction id and a customer id."""
    _prepare(spark)
    return cleanse.require_keys(landing_rows(spark, tables_dir))


SILVER_CLEANSE_SQL = f"""
SELECT amount, countryDest, countryOrig, customer_id, id, isUnauthorizedOverdraft, nameDest, nameOrig,
       newBalanceDest, newBalanceOrig, oldBalanceDest, oldBalanceOrig, step, type,
       {ts()} AS event_time, CAST(NULL AS VARCHAR) AS _rescued_data,
       {num('newBalanceOrig')} - {num('oldBalanceOrig')} AS diffOrig,
       {num('newBalanceDest')} - {num('oldBalanceDest')} AS diffDest
FROM txn_landing WHERE id IS NOT NULL AND customer_id IS NOT NULL
"""


def silver_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the bronze-to-silver step."""
    _prepare(spark)
    return silver_rows(spark, tables_dir)


QUARANTINE_BAD_ROWS_SQL = f"""
WITH r AS (
  SELECT source_file, id, customer_id, list_filter([
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN ({ts()}) IS NULL THEN 'bad_event_time' END,
    CASE WHEN NOT {is_num('amount')} THEN 'bad_amount' END,
    CASE WHEN NOT ({is_num('newBalanceDest')} AND {is_num('newBalanceOrig')}
                   AND {is_num('oldBalanceDest')} AND {is_num('oldBalanceOrig')}) THEN 'bad_balance' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM txn_landing
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Landing rows with missing keys or unreadable values, with the problems found.

    They are written as a quarantine table to ``location`` (or a new folder
    under the shared work folder) and read back from it.
    """
    _prepare(spark)
    held = cleanse.quarantine_bad_rows(landing_rows(spark, tables_dir))
    target = location or new_work_dir(spark, "quarantine")
    held.write.parquet(target)
    return spark.read.schema(held.schema).parquet(target)


# -- quality reports ------------------------------------------------------------

LANDING_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT source_file, id, customer_id, event_time, amount, count(*) AS n
  FROM txn_landing
  GROUP BY source_file, amount, countryDest, countryOrig, customer_id, id, isUnauthorizedOverdraft, nameDest,
           nameOrig, newBalanceDest, newBalanceOrig, oldBalanceDest, oldBalanceOrig, step, type, event_time
)
SELECT source_file, sum(n)::BIGINT AS rows,
       sum(CASE WHEN id IS NULL THEN n ELSE 0 END)::BIGINT AS missing_id,
       sum(CASE WHEN customer_id IS NULL THEN n ELSE 0 END)::BIGINT AS missing_customer,
       sum(CASE WHEN ({ts()}) IS NULL THEN n ELSE 0 END)::BIGINT AS bad_event_time,
       sum(CASE WHEN NOT {is_num('amount')} THEN n ELSE 0 END)::BIGINT AS bad_amount,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM d GROUP BY source_file
"""


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality per landing file."""
    _prepare(spark)
    return quality.landing_quality_report(landing_rows(spark, tables_dir))


DUPLICATE_TXN_IDS_SQL = """
SELECT id, count(*) AS occurrences, count(DISTINCT source_file) AS files,
       count(DISTINCT (amount, countryDest, countryOrig, customer_id, id, isUnauthorizedOverdraft, nameDest,
                       nameOrig, newBalanceDest, newBalanceOrig, oldBalanceDest, oldBalanceOrig, step, type,
                       event_time)) = 1 AS identical
FROM txn_landing WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def duplicate_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, and whether the copies agree."""
    _prepare(spark)
    return quality.duplicate_txn_ids(landing_rows(spark, tables_dir))


LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT source_file, id, customer_id, {ts()} AS event_time,
         strptime(substr(source_file, 1, 13), '%Y-%m-%d-%H') AS file_hour
  FROM txn_landing
)
SELECT source_file, id, customer_id, event_time,
       date_diff('hour', date_trunc('hour', event_time), file_hour)::BIGINT AS hours_late
FROM r WHERE event_time IS NOT NULL AND date_trunc('hour', event_time) < file_hour
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in a file whose hour is later than their event hour."""
    _prepare(spark)
    return quality.late_arrivals(landing_rows(spark, tables_dir))


STEP_TIME_MISMATCH_SQL = f"""
WITH r AS (
  SELECT source_file, id, TRY_CAST(step AS BIGINT) AS step, {ts()} AS event_time,
         epoch_us({ts()}) - epoch_us(TIMESTAMP '2023-01-01 00:00:00') AS us
  FROM txn_landing WHERE regexp_full_match(step, '[0-9]+')
)
SELECT source_file, id, step, event_time, (floor(us / 3600000000) + 1)::BIGINT AS event_step
FROM r WHERE step IS NOT NULL AND event_time IS NOT NULL
  AND NOT (us >= (step - 1) * 3600000000 AND us <= step * 3600000000)
"""


def step_time_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose hour number disagrees with their event time."""
    _prepare(spark)
    return quality.step_time_mismatch(landing_rows(spark, tables_dir))


BALANCE_MISMATCH_ROWS_SQL = f"""
WITH r AS (
  SELECT source_file, id, customer_id, upper(trim(type)) AS kind,
         {num('amount')} AS amount, {num('oldBalanceOrig')} AS old, {num('newBalanceOrig')} AS new_balance
  FROM txn_landing WHERE id IS NOT NULL AND customer_id IS NOT NULL
), e AS (
  SELECT *, CASE WHEN kind IN ('CASH_OUT', 'TRANSFER', 'PAYMENT', 'DEBIT') THEN greatest(0.0, old - amount)
                 WHEN kind = 'CASH_IN' THEN old + amount END AS expected
  FROM r
)
SELECT source_file, id, customer_id, kind, expected, new_balance FROM e
WHERE amount IS NOT NULL AND expected IS NOT NULL AND new_balance IS NOT NULL
  AND abs(new_balance - expected) > 0.005
"""


def balance_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose sender's new balance does not follow from old balance and amount."""
    _prepare(spark)
    return quality.balance_mismatch_rows(cleanse.require_keys(landing_rows(spark, tables_dir)))


# -- hourly counts and flags ---------------------------------------------------

HOURLY_TXN_COUNTS_SQL = f"""
WITH {KEYED}
SELECT customer_id, {HOUR} AS event_hour, count(*) AS no_of_txn FROM keyed GROUP BY 1, 2
"""


def hourly_txn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many transactions each customer made in each clock hour (the fraud signal)."""
    _prepare(spark)
    return counts.hourly_txn_counts(silver_rows(spark, tables_dir))


FRAUD_FLAGS_SQL = f"""
WITH {KEYED}
SELECT customer_id, {HOUR} AS event_hour, count(*) AS no_of_txn FROM keyed
WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > {FRAUD_THRESHOLD}
"""


def fraud_flags(spark: SparkSession, tables_dir: str, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Customer-hours whose count is above the threshold, for investigation."""
    _prepare(spark)
    return counts.fraud_flags(counts.hourly_txn_counts(silver_rows(spark, tables_dir)), threshold)


TUMBLING_COUNTS_SQL = f"""
WITH {TIMED}
SELECT date_trunc('hour', ts) AS start_time, customer_id, count(*) AS no_of_txn FROM timed GROUP BY 1, 2
"""


def tumbling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per customer per 60-minute tumbling event-time window, no lateness rule."""
    _prepare(spark)
    return counts.tumbling_counts(silver_rows(spark, tables_dir))


WINDOW_FLAGS_SQL = f"""
WITH {TIMED}
SELECT date_trunc('hour', ts) AS start_time, customer_id, count(*) AS no_of_txn FROM timed
GROUP BY 1, 2
HAVING count(*) > {FRAUD_THRESHOLD}
   AND date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT max(ts) FROM timed) - INTERVAL 60 MINUTE
"""


def window_flags(spark: SparkSession, tables_dir: str, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Closed 60-minute windows where a customer's count exceeds the threshold."""
    _prepare(spark)
    return counts.window_flags(silver_rows(spark, tables_dir), threshold)


OVERDRAFT_HOURS_SQL = f"""
WITH {TIMED}
SELECT customer_id, {HOUR} AS event_hour,
       count(*) FILTER (WHERE trim(isUnauthorizedOverdraft) = '1' OR lower(trim(isUnauthorizedOverdraft)) = 'true')
         AS overdrafts,
       count(*) AS no_of_txn
FROM timed GROUP BY 1, 2 HAVING overdrafts > 0
"""


def overdraft_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer-hour: unauthorised-overdraft transactions, next to all transactions."""
    _prepare(spark)
    return counts.overdraft_hours(silver_rows(spark, tables_dir))


CROSS_BORDER_COUNTS_SQL = f"""
WITH {TIMED}
SELECT customer_id, {HOUR} AS event_hour, count(*) AS cross_border FROM timed
WHERE countryOrig IS NOT NULL AND countryDest IS NOT NULL AND upper(trim(countryOrig)) <> upper(trim(countryDest))
GROUP BY 1, 2
"""


def cross_border_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer-hour: transactions whose sender and receiver countries differ."""
    _prepare(spark)
    return counts.cross_border_counts(silver_rows(spark, tables_dir))


# -- trailing hour -------------------------------------------------------------

TRAILING_HOUR_COUNTS_SQL = f"""
WITH {TIMED}
SELECT source_file, id, customer_id, ts AS event_time,
       count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(ts)
                      RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS trailing_count
FROM timed
"""


def trailing_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each transaction, the same customer's transactions in the hour ending at it."""
    _prepare(spark)
    rows = timed_rows(spark, tables_dir).select("source_file", "id", "customer_id", "event_time")
    return trailing.trailing_counts(rows).select("source_file", "id", "customer_id", "event_time", "trailing_count")


TRAILING_HOUR_FLAGS_SQL = f"""
WITH {TIMED},
c AS (
  SELECT customer_id, ts,
         count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(ts)
                        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n
  FROM timed
)
SELECT customer_id, count(*) AS flagged_rows, max(n) AS max_trailing, min(ts) AS first_flagged_at
FROM c WHERE n > {FRAUD_THRESHOLD} GROUP BY customer_id
"""


def trailing_hour_flags(spark: SparkSession, tables_dir: str, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Customers with a transaction whose trailing one-hour count exceeds the threshold."""
    _prepare(spark)
    rows = timed_rows(spark, tables_dir).select("customer_id", "event_time")
    return trailing.trailing_hour_flags(trailing.trailing_counts(rows), threshold)


BURST_MINUTES = 20
BURST_SIZE = 3

SHORT_BURST_FLAGS_SQL = f"""
WITH {TIMED},
c AS (
  SELECT customer_id, ts,
         count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(ts)
                        RANGE BETWEEN {BURST_MINUTES * 60_000_000 - 1} PRECEDING AND CURRENT ROW) AS n
  FROM timed
)
SELECT customer_id, count(*) AS burst_rows, max(n) AS max_in_window, min(ts) AS first_burst_at
FROM c WHERE n >= {BURST_SIZE} GROUP BY customer_id
"""


def short_burst_flags(
    spark: SparkSession, tables_dir: str, minutes: int = BURST_MINUTES, size: int = BURST_SIZE
) -> DataFrame:
    """Customers with bursts: transactions that complete at least ``size`` transactions of the
    same customer within ``minutes`` (ending at the transaction, inclusive), wherever clock hours fall.

    Per customer: how many such transactions, the most transactions in one such span, and the
    first burst time. Uses the same slot-split trailing count as the one-hour signal.
    """
    _prepare(spark)
    rows = timed_rows(spark, tables_dir).select("customer_id", "event_time")
    counted = trailing.trailing_counts(rows, width_seconds=minutes * 60, slot_seconds=60)
    return (
        counted.where(F.col("trailing_count") >= F.lit(size))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("burst_rows"),
            F.max("trailing_count").alias("max_in_window"),
            F.min("event_time").alias("first_burst_at"),
        )
    )


# -- lateness -------------------------------------------------------------------

_ARRIVAL_MARKS = f"""{TIMED},
arr AS (SELECT landed_at, max(ts) AS m FROM timed GROUP BY landed_at),
marks AS (SELECT a.landed_at, (SELECT max(b.m) FROM arr b WHERE b.landed_at < a.landed_at) AS w FROM arr a),
flagged AS (
  SELECT t.*, k.w - INTERVAL 60 MINUTE AS watermark,
         coalesce(date_trunc('hour', t.ts) + INTERVAL 1 HOUR <= k.w - INTERVAL 60 MINUTE, false) AS late
  FROM timed t JOIN marks k USING (landed_at)
)"""

WATERMARK_LATE_ROWS_SQL = f"""
WITH {_ARRIVAL_MARKS}
SELECT source_file, id, customer_id, ts AS event_time, watermark FROM flagged WHERE late
"""


def watermark_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a 60-minute lateness bound would drop, given the files that landed before theirs."""
    _prepare(spark)
    rows = timed_rows(spark, tables_dir).select("source_file", "landed_at", "id", "customer_id", "event_time")
    return lateness.watermark_late_rows(rows)


WINDOW_LIVE_RECONCILE_SQL = f"""
WITH {_ARRIVAL_MARKS}
SELECT customer_id, date_trunc('hour', ts) AS start_time, count(*) AS live_count,
       count(*) FILTER (WHERE NOT late) AS window_count
FROM flagged GROUP BY 1, 2
HAVING live_count <> window_count
   AND date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT max(ts) FROM timed) - INTERVAL 60 MINUTE
"""


def window_live_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed customer-hours where dropping late rows changed the count."""
    _prepare(spark)
    rows = timed_rows(spark, tables_dir).select("source_file", "landed_at", "id", "customer_id", "event_time")
    return lateness.window_live_reconcile(rows)


LANDING_FILES_OUT_OF_ORDER_SQL = """
WITH f AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows FROM txn_landing GROUP BY 1)
SELECT a.source_file, a.landed_at, count(*) AS overtaken_by, a.rows
FROM f a JOIN f b ON b.source_file > a.source_file AND b.landed_at < a.landed_at
GROUP BY a.source_file, a.landed_at, a.rows
"""


def landing_files_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that arrived after files with later names (a name cursor would skip them)."""
    _prepare(spark)
    return lateness.landing_files_out_of_order(landing_rows(spark, tables_dir).select("source_file", "landed_at"))


# -- summaries ------------------------------------------------------------------

CUSTOMER_DAILY_ACTIVITY_SQL = f"""
WITH {TIMED},
h AS (SELECT customer_id, {HOUR} AS event_hour, count(*) AS n, sum({num('amount')}) AS amt FROM timed GROUP BY 1, 2)
SELECT customer_id, substr(event_hour, 1, 10) AS day, sum(n)::BIGINT AS txn_count, sum(amt) AS amount_sum,
       count(*) AS active_hours, max(n) AS max_hourly
FROM h GROUP BY 1, 2
"""


def customer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's day: transactions, amount moved, active hours and busiest hour."""
    _prepare(spark)
    return activity.customer_daily_activity(timed_rows(spark, tables_dir))


HOURLY_TYPE_MIX_SQL = f"""
WITH {TIMED}
SELECT {HOUR} AS event_hour, upper(trim(type)) AS kind, count(*) AS txn_count, sum({num('amount')}) AS amount_sum
FROM timed GROUP BY 1, 2
"""


def hourly_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's transactions by kind, with count and amount."""
    _prepare(spark)
    return activity.hourly_type_mix(timed_rows(spark, tables_dir))


CUSTOMER_RATE_BASELINE_SQL = f"""
WITH {TIMED},
h AS (SELECT customer_id, {HOUR} AS event_hour, count(*) AS n FROM timed GROUP BY 1, 2)
SELECT customer_id, count(*) AS active_hours, sum(n)::BIGINT AS txn_count, sum(n) / count(*) AS mean_hourly,
       stddev_pop(n) AS stddev_hourly, max(n) AS max_hourly
FROM h GROUP BY 1
"""


def customer_rate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's usual hourly rate: active hours, mean, spread and peak."""
    _prepare(spark)
    return activity.customer_rate_baseline(timed_rows(spark, tables_dir))


TOP_CUSTOMERS_BY_TXN_SQL = f"""
WITH {KEYED},
c AS (SELECT customer_id, count(*) AS txn_count FROM keyed GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, customer_id) AS INTEGER) AS rank, customer_id, txn_count
FROM c ORDER BY txn_count DESC, customer_id LIMIT 100
"""


def top_customers_by_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the most transactions."""
    _prepare(spark)
    return ranking.top_customers(silver_rows(spark, tables_dir), 100)


HOURLY_TOP_CUSTOMERS_SQL = f"""
WITH {TIMED},
c AS (SELECT {HOUR} AS event_hour, customer_id, count(*) AS no_of_txn FROM timed GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_hour ORDER BY no_of_txn DESC, customer_id) AS INTEGER)
             AS rank FROM c)
SELECT event_hour, rank, customer_id, no_of_txn FROM r WHERE rank <= 3
"""


def hourly_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hour, the three customers with the most transactions."""
    _prepare(spark)
    return ranking.hourly_top_customers(silver_rows(spark, tables_dir).where(F.col("event_time").isNotNull()), 3)


# -- time buckets ---------------------------------------------------------------

DISTINCT_TIME_BUCKETS_SQL = f"""
WITH r AS (SELECT {ts()} AS ts FROM txn_landing)
SELECT 'hour' AS grain, {HOUR} AS label, count(*) AS rows FROM r WHERE ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'day' AS grain, strftime(ts, '%Y-%m-%d') AS label, count(*) AS rows FROM r WHERE ts IS NOT NULL GROUP BY 2
"""


def distinct_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and days that have transactions, with row counts (all rows with a valid time)."""
    _prepare(spark)
    timed = landing_rows(spark, tables_dir).select(event_time("event_time").alias("event_time"))
    return buckets.distinct_time_buckets(timed.where(F.col("event_time").isNotNull()))


ORDERED_TIME_BUCKETS_SQL = f"""
WITH h AS (SELECT DISTINCT date_trunc('hour', {ts()}) AS bucket_start FROM txn_landing)
SELECT strftime(bucket_start, '%Y-%m-%d-%H') AS label, bucket_start,
       row_number() OVER (ORDER BY bucket_start) AS position
FROM h WHERE bucket_start IS NOT NULL
"""


def ordered_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with transactions from oldest to newest, the delivery order of their files."""
    _prepare(spark)
    timed = landing_rows(spark, tables_dir).select(event_time("event_time").alias("event_time"))
    return buckets.ordered_time_buckets(timed.where(F.col("event_time").isNotNull()))


BUCKET_GRAIN = "day"
BUCKET_LABEL = "2023-01-15"

TIME_BUCKET_FILTER_SQL = f"""
SELECT * FROM txn_landing
WHERE ({ts()}) >= TIMESTAMP '2023-01-15 00:00:00' AND ({ts()}) < TIMESTAMP '2023-01-16 00:00:00'
"""


def time_bucket_filter(
    spark: SparkSession, tables_dir: str, grain: str = BUCKET_GRAIN, label: str = BUCKET_LABEL
) -> DataFrame:
    """Landing rows whose event time falls in one UTC hour or day."""
    _prepare(spark)
    return buckets.time_bucket_filter(landing_rows(spark, tables_dir), grain, label)


CURSOR_FILE = "2023-01-15-12_0000.csv"

ROWS_AFTER_FILE_SQL = f"SELECT * FROM txn_landing WHERE source_file > '{CURSOR_FILE}'"


def rows_after_file(spark: SparkSession, tables_dir: str, cursor: str = CURSOR_FILE) -> DataFrame:
    """Landing rows whose file name sorts strictly after a cursor file name."""
    _prepare(spark)
    return cursor_ops.rows_after_file(landing_rows(spark, tables_dir), cursor)
