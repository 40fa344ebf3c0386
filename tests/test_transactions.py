"""Each landing-row job against the SQL statement kept beside it."""

import pytest

from ledgerline.plans import transactions as tx
from tests.oracle import assert_same

CASES = [
    (tx.parse_event_time, tx.PARSE_EVENT_TIME_SQL),
    (tx.balance_changes, tx.BALANCE_CHANGES_SQL),
    (tx.require_keys, tx.REQUIRE_KEYS_SQL),
    (tx.silver_cleanse, tx.SILVER_CLEANSE_SQL),
    (tx.quarantine_bad_rows, tx.QUARANTINE_BAD_ROWS_SQL),
    (tx.landing_quality_report, tx.LANDING_QUALITY_REPORT_SQL),
    (tx.duplicate_txn_ids, tx.DUPLICATE_TXN_IDS_SQL),
    (tx.late_arrivals, tx.LATE_ARRIVALS_SQL),
    (tx.step_time_mismatch, tx.STEP_TIME_MISMATCH_SQL),
    (tx.balance_mismatch_rows, tx.BALANCE_MISMATCH_ROWS_SQL),
    (tx.hourly_txn_counts, tx.HOURLY_TXN_COUNTS_SQL),
    (tx.fraud_flags, tx.FRAUD_FLAGS_SQL),
    (tx.tumbling_counts, tx.TUMBLING_COUNTS_SQL),
    (tx.window_flags, tx.WINDOW_FLAGS_SQL),
    (tx.overdraft_hours, tx.OVERDRAFT_HOURS_SQL),
    (tx.cross_border_counts, tx.CROSS_BORDER_COUNTS_SQL),
    (tx.trailing_hour_counts, tx.TRAILING_HOUR_COUNTS_SQL),
    (tx.trailing_hour_flags, tx.TRAILING_HOUR_FLAGS_SQL),
    (tx.short_burst_flags, tx.SHORT_BURST_FLAGS_SQL),
    (tx.watermark_late_rows, tx.WATERMARK_LATE_ROWS_SQL),
    (tx.window_live_reconcile, tx.WINDOW_LIVE_RECONCILE_SQL),
    (tx.landing_files_out_of_order, tx.LANDING_FILES_OUT_OF_ORDER_SQL),
    (tx.customer_daily_activity, tx.CUSTOMER_DAILY_ACTIVITY_SQL),
    (tx.hourly_type_mix, tx.HOURLY_TYPE_MIX_SQL),
    (tx.customer_rate_baseline, tx.CUSTOMER_RATE_BASELINE_SQL),
    (tx.top_customers_by_txn, tx.TOP_CUSTOMERS_BY_TXN_SQL),
    (tx.hourly_top_customers, tx.HOURLY_TOP_CUSTOMERS_SQL),
    (tx.distinct_time_buckets, tx.DISTINCT_TIME_BUCKETS_SQL),
    (tx.ordered_time_buckets, tx.ORDERED_TIME_BUCKETS_SQL),
    (tx.time_bucket_filter, tx.TIME_BUCKET_FILTER_SQL),
    (tx.rows_after_file, tx.ROWS_AFTER_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_small(spark, small_tables, job, sql):
    assert_same(job(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)
