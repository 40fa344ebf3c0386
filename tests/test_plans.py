"""Physical plans keep the properties the jobs rely on at scale."""

import inspect
import re

import pytest

from ledgerline.plans import reviews, transactions
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_what_it_needs(spark, small_tables):
    plan = _plan(transactions.hourly_txn_counts(spark, small_tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 3 for s in schemas)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(customer_id)]" in plan
    assert plan.count("Exchange") == 1


def test_bucket_filter_and_cursor_reach_the_scan(spark, small_tables):
    assert "StringStartsWith(event_time,2023-01-15)" in _plan(transactions.time_bucket_filter(spark, small_tables))
    assert "GreaterThan(source_file," in _plan(transactions.rows_after_file(spark, small_tables))


def test_top_k_limits_before_the_shuffle(spark, small_tables):
    assert "WindowGroupLimit" in _plan(transactions.hourly_top_customers(spark, small_tables))
    assert "WindowGroupLimit" in _plan(reviews.sampled_audit_rows(spark, small_tables))
    assert "TakeOrderedAndProject" in _plan(transactions.top_customers_by_txn(spark, small_tables))
