"""The layer streams on small made-up inputs: additive live counts, replays, watermarks, copies."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.cleanse import quarantine_bad_rows
from ledgerline.schemas import BRONZE_SCHEMA, LANDING_FIELDS
from ledgerline.streaming import layers
from ledgerline.streaming.site import Site


def _bronze_rows(spark, rows):
    """Bronze rows from (customer, id, event_time text); other fields are made up for the test."""
    data = []
    for customer, txn_id, ts in rows:
        values = {f: None for f in LANDING_FIELDS}
        values.update(customer_id=customer, id=txn_id, event_time=ts, amount="1.00", type="PAYMENT")
        data.append(tuple(values[f] for f in LANDING_FIELDS) + (None, f"{ts[:13]}.csv"))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def _site(scratch, name="east_main"):
    return Site(name, os.path.join(scratch, name + "-" + uuid.uuid4().hex[:6]))


def _live(spark, site):
    gold = site.table(spark, "gold_txn_live").read()
    return {(r.customer_id, r.event_hour): r.no_of_txn for r in layers.current_live_counts(gold).collect()}


def test_key_across_batches_adds_up_and_replays_change_nothing(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    bronze = site.table(spark, "bronze_txn")
    bronze.commit(_bronze_rows(spark, [("a", "1", "2024-01-01T00:05:00.000Z"), ("a", "2", "2024-01-01T00:10:00.000Z")]), 1)
    layers.run_to_end(layers.start_silver(spark, site))
    layers.run_to_end(layers.start_live_gold(spark, site))
    bronze.commit(_bronze_rows(spark, [("a", "3", "2024-01-01T00:20:00.000Z"), ("b", "4", "bad time")]), 2)
    layers.run_to_end(layers.start_silver(spark, site, layers.CONTINUOUS))
    layers.run_to_end(layers.start_live_gold(spark, site, layers.CONTINUOUS))
    assert _live(spark, site) == {("a", "2024-01-01-00"): 3, ("b", None): 1}
    versions = site.table(spark, "gold_txn_live").versions()
    # A run with nothing new and a replayed version both leave the table as it is.
    layers.run_to_end(layers.start_live_gold(spark, site))
    gold = site.table(spark, "gold_txn_live")
    assert not gold.commit(gold.read().where(F.col("version") == versions[-1]).drop("version"), versions[-1])
    assert gold.versions() == versions
    assert _live(spark, site) == {("a", "2024-01-01-00"): 3, ("b", None): 1}
    audit = layers.read_audit(spark, site).where(F.col("stream") == "east_main_gold").collect()
    assert sorted(r.sink_version for r in audit) == versions
    assert all('"stream": "east_main_gold"' in r.tag for r in audit)


def test_quarantine_keeps_rows_with_problems_next_to_silver(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    rows = [("a", "1", "2024-01-01T00:05:00.000Z"), ("a", None, "2024-01-01T00:06:00.000Z"), ("a", "3", "")]
    site.table(spark, "bronze_txn").commit(_bronze_rows(spark, rows), 1)
    layers.run_to_end(layers.start_silver(spark, site))
    assert site.table(spark, "silver_txn").read().count() == 2
    held = {r.id: list(r.reasons) for r in site.table(spark, "quarantine_txn").read().collect()}
    assert held[None] == ["missing_id", "bad_balance"]
    assert held["3"] == ["bad_event_time", "bad_balance"]


def test_windows_close_once_and_late_rows_drop(spark, scratch):
    # Batches of rows made up for the test, each committed and run separately.
    batches = [
        [("a", "1", "2024-01-01T00:05:00.000Z"), ("a", "2", "2024-01-01T00:10:00.000Z")],
        [("b", "3", "2024-01-01T02:00:00.000Z")],
        [("c", "4", "2024-01-01T00:30:00.000Z")],
        [("d", "5", "2024-01-01T00:40:00.000Z"), ("b", "6", "2024-01-01T01:30:00.000Z")],
        [("b", "7", "2024-01-01T03:00:00.000Z")],
    ]
    site = _site(scratch, "west_main")
    site.declare_tables(spark)
    for v, rows in enumerate(batches, start=1):
        site.table(spark, "bronze_txn").commit(_bronze_rows(spark, rows), v)
        layers.run_to_end(layers.start_silver(spark, site))
        layers.run_to_end(layers.start_window_gold(spark, site))
    out = site.table(spark, "gold_txn_window").read().collect()
    got = sorted((r.start_time.strftime("%H:%M"), r.customer_id, r.no_of_txn) for r in out)
    assert len(got) == len({(s, c) for s, c, _ in got})
    assert ("00:00", "a", 2) in got and ("01:00", "b", 1) in got
    assert all(c != "d" for _, c, _ in got)
    assert all(s not in ("02:00", "03:00") for s, _, _ in got)


def test_event_hours_are_utc_whatever_the_session_zone(spark):
    from ledgerline.functions import event_time

    df = spark.createDataFrame([("2024-01-01T23:30:00.000Z",)], "t string")
    us = df.select(F.unix_micros(event_time("t"))).first()[0]
    assert us == int(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_live_gold_versions_hold_only_their_own_batch(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    gold, bronze = site.table(spark, "gold_txn_live"), site.table(spark, "bronze_txn")
    # Stands for a version copied from another site.
    gold.commit(spark.createDataFrame([("a", "2024-01-01-01", 5)], "customer_id string, event_hour string, no_of_txn long"), 1)
    for v in range(1, 5):
        bronze.commit(_bronze_rows(spark, [("a", str(v), f"2024-01-01T0{v % 2}:0{v}:00.000Z")]), v)
        layers.run_to_end(layers.start_silver(spark, site))
        layers.run_to_end(layers.start_live_gold(spark, site))
    added = {r.version: (r.event_hour, r.no_of_txn) for r in gold.read().where("version > 1").collect()}
    assert added == {v + 1: (f"2024-01-01-0{v % 2}", 1) for v in range(1, 5)}
    assert _live(spark, site) == {("a", "2024-01-01-00"): 2, ("a", "2024-01-01-01"): 7}


def test_alerts_come_once_when_a_count_grows_over_batches(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    hours = [["00"], ["00", "05"], ["00", "05"], ["05", "03"]]
    for v, batch in enumerate(hours, start=1):
        rows = [("a", f"{v}-{h}", f"2024-01-01T{h}:0{v}:00.000Z") for h in batch]
        site.table(spark, "bronze_txn").commit(_bronze_rows(spark, rows), v)
        layers.run_to_end(layers.start_silver(spark, site))
        layers.run_to_end(layers.start_fraud_alerts(spark, site, 1))
    alerts = site.table(spark, "fraud_alerts").read().collect()
    assert sorted((r.event_hour, r.version) for r in alerts) == [("2024-01-01-00", 2), ("2024-01-01-05", 3)]


def test_batches_are_not_kept_in_memory(spark, scratch, monkeypatch):
    site = _site(scratch)
    site.declare_tables(spark)
    site.table(spark, "bronze_txn").commit(_bronze_rows(spark, [("a", "1", "2024-01-01T00:05:00.000Z")]), 1)
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    layers.run_to_end(layers.start_silver(spark, site))
    layers.run_to_end(layers.start_live_gold(spark, site))
    assert _live(spark, site) == {("a", "2024-01-01-00"): 1} and not kept


def test_silver_reads_new_bronze_only_for_what_it_writes(spark, scratch, monkeypatch):
    site = _site(scratch)
    site.declare_tables(spark)
    bronze = site.table(spark, "bronze_txn")
    row = ("a", "1", "2024-01-01T00:05:00.000Z")
    bronze.commit(_bronze_rows(spark, [row, row, (None, "2", row[2])]), 1)
    bronze.commit(_bronze_rows(spark, [("a", None, row[2])]), 2)
    bronze.commit(_bronze_rows(spark, [row]).where("id = 'none'"), 3)
    commits, kind = [], type(bronze)
    commit = kind.commit
    monkeypatch.setattr(kind, "commit", lambda table, rows, *more, **how: commits.append(rows) or commit(table, rows, *more, **how))
    monkeypatch.setattr(type(spark.range(1)), "agg", lambda *more: pytest.fail("bronze is read for its newest version"))
    layers.run_to_end(layers.start_silver(spark, site))
    monkeypatch.undo()
    scans = [x._jdf.queryExecution().executedPlan().toString() for x in commits]
    assert len(scans) == 2 and all("FileScan parquet" in x for x in scans) and "nameDest" not in scans[0]
    assert [r.id for r in site.table(spark, "silver_txn").read().collect()] == ["1", "1"]
    # Version 2 counts as read though silver drops its rows; version 3 has none.
    assert [json.loads(r.source_position) for r in layers.read_audit(spark, site).collect()] == [{"version": 2}]


def test_a_stream_of_versions_begins_after_the_copied_ones(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    bronze = site.table(spark, "bronze_txn")
    for v in (1, 2):
        bronze.commit(_bronze_rows(spark, [("a", str(v), "2024-01-01T00:05:00.000Z")]), v)
    layers.run_to_end(layers.start_silver(spark, site, after_version=2))
    assert site.table(spark, "silver_txn").versions() == []
    bronze.commit(_bronze_rows(spark, [("a", "3", "2024-01-01T00:05:00.000Z")]), 3)
    layers.run_to_end(layers.start_silver(spark, site, after_version=2))
    assert [r.id for r in site.table(spark, "silver_txn").read().collect()] == ["3"]
    assert [r.source_position for r in layers.read_audit(spark, site).orderBy("batch_id").collect()] == [None, '{"version": 3}']


def test_no_rows_make_no_version(spark, scratch):
    table = _site(scratch).table(spark, "bronze_txn")
    row = _bronze_rows(spark, [("a", "1", "2024-01-01T00:05:00.000Z")])
    assert not table.commit(row.where("id = 'none'"), 1, skip_empty=True)
    assert table.commit(row, 2, skip_empty=True) and table.versions() == [2]


def test_many_small_versions_have_one_file_each_and_are_listed_by_few_tasks(spark, scratch):
    table = _site(scratch).table(spark, "bronze_txn")
    rows = _bronze_rows(spark, [("a", str(i), "2024-01-01T00:05:00.000Z") for i in range(160)])
    table.commit_versions(rows.withColumn("version", F.col("id").cast("long") % 40).repartition(8))
    assert all(len([f for f, _ in table.fs.list_files(table.version_path(v)) if "part-" in f]) == 1 for v in range(40))
    spark.sparkContext.setJobGroup("listing", "listing")
    table.read()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 40


def test_a_commit_is_one_job_also_when_it_looks_for_rows(spark, scratch):
    table = _site(scratch).table(spark, "bronze_txn").create()
    rows = _bronze_rows(spark, [("a", "1", "2024-01-01T00:05:00.000Z")])
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "commit")
    try:
        assert table.commit(rows, 1, skip_empty=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    assert not table.commit(rows.where("id = 'none'"), 2, skip_empty=True)
    assert table.versions() == [1]


def test_clean_rows_get_no_list_of_problems(spark):
    rows = _bronze_rows(spark, [("a", "1", "2024-01-01T00:05:00.000Z"), (None, "2", "2024-01-01 00:05")])
    found = quarantine_bad_rows(rows)
    filters = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("array" in x for x in filters)
    assert [r.reasons for r in found.where("id = '2'").collect()] == [["missing_customer", "bad_event_time", "bad_balance"]]
