"""Active customers from stored summaries, and landing files lost or taken twice in a failover."""

import datetime as dt
from ledgerline.plans import lineage, reviews
from tests.oracle import assert_same, duck

EXACT = """
WITH rows AS (SELECT DISTINCT customer_id, date_trunc('hour', try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ')) AS hour
              FROM txn_landing WHERE id IS NOT NULL AND customer_id IS NOT NULL
              AND regexp_full_match(event_time, '[0-9-]{10}T[0-9:]{8}\\.[0-9]{3}Z'))
SELECT strftime(h.hour, '%Y-%m-%d-%H'), count(DISTINCT customer_id)
FROM (SELECT DISTINCT hour FROM rows) h JOIN rows r ON r.hour > h.hour - to_hours(?) AND r.hour <= h.hour GROUP BY 1
"""


def test_spans_from_stored_summaries(spark, small_tables, scratch):
    for hours in (24, 1, 100):
        # Later spans are answered without the transactions: their folder doesn't exist.
        tables = small_tables if hours == 24 else f"{scratch}/nowhere"
        found = dict(map(tuple, reviews.active_customers_by_span(spark, tables, hours, f"{scratch}/kept").collect()))
        exact = dict(duck(small_tables).execute(EXACT, [hours]).fetchall())
        assert found.keys() == exact.keys()
        assert all(abs(found[h] - n) <= max(2, 0.05 * n) for h, n in exact.items())


def test_file_audit_matches_sql(spark, small_tables):
    assert_same(lineage.failover_file_audit(spark, small_tables), small_tables, lineage.FAILOVER_FILE_AUDIT_SQL)
