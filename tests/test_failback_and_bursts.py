"""Returning to the main site, checking copies, bursts, unique counts and tables by name, on made-up transactions."""

import datetime as dt
import pathlib
import random

import pytest
from ledgerline.schemas import LANDING_FIELDS
from ledgerline.streaming import catalog, layers
from ledgerline.streaming.bursts import burst_alerts
from tests.test_streaming import _bronze_rows, _site

# Made up for the test: six landing files in the order they arrive, the fourth under an early name.
ARRIVALS = ["2024-01-01-03", "2024-01-01-04", "2024-01-01-05", "2024-01-01-01", "2024-01-01-06", "2024-01-01-02"]


def _deliver(site, names):
    folder = pathlib.Path(site.landing)
    folder.mkdir(parents=True, exist_ok=True)
    for name in names:
        lines = [",".join(LANDING_FIELDS)]
        for i, customer in enumerate(["a", "b", "a", ""]):
            values = dict.fromkeys(LANDING_FIELDS, "") | {"customer_id": customer, "id": f"{name}-{i}", "event_time": f"{name[:10]}T{name[11:]}:0{i}:00.000Z"}
            lines.append(",".join(values[f] for f in LANDING_FIELDS))
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")


def _drain(spark, site):
    for start in (layers.start_bronze, layers.start_silver, layers.start_live_gold):
        layers.run_to_end(start(spark, site))


def _times(*minutes):
    return [(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z" for m in minutes]


def test_bursts_across_hours_with_late_and_repeated_rows(spark, scratch):
    chosen = random.Random(6)
    rows = [(c, f"{c}{i}", t) for c in "ab" for i, t in enumerate(_times(*[chosen.randint(0, 400) for _ in range(40)]))]
    rows += [("c", "1", _times(50)[0]), ("c", "2", _times(70)[0]), ("c", "3", "no time"), ("d", "1", _times(0)[0]), ("d", "2", _times(60)[0])]
    chosen.shuffle(rows)
    waves = [rows[:40], rows[40:], rows[:20]]
    site = _site(scratch)
    site.declare_tables(spark)
    for version, wave in enumerate(waves, start=1):
        site.table(spark, "bronze_txn").commit(_bronze_rows(spark, wave), version)
        layers.run_to_end(layers.start_silver(spark, site))
        layers.run_to_end(layers.start_burst_alerts(spark, site, 3))
    parse = lambda t: dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S.%fZ")
    timed = [(c, i, parse(t)) for wave in waves for c, i, t in wave if t != "no time"]
    hour = dt.timedelta(hours=1)
    expected = {(c, i, t) for c, i, t in timed if sum(c == x and t - hour < u <= t for x, _, u in timed) > 3}
    found = [tuple(x) for x in site.table(spark, "burst_alerts").read().drop("version").collect()]
    assert len(found) == len(set(found)) and set(found) == expected != set()


def test_burst_alerts_leave_no_state_and_skip_copied_rows_after_a_restart(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    waves = [[("a", "1", _times(0)[0])], [("a", "2", _times(50)[0])], [("a", "3", _times(55)[0]), ("b", "1", "no time")], [("b", "2", "no time")]]
    found = []
    for version, wave in enumerate(waves, start=1):
        site.table(spark, "bronze_txn").commit(_bronze_rows(spark, wave), version)
        layers.run_to_end(layers.start_silver(spark, site))
        if version > 1:
            layers.run_to_end(layers.start_burst_alerts(spark, site, 1, after_version=1 if version == 2 else None))
            found.append({r.id for r in site.table(spark, "burst_alerts").read().collect()})
    assert found == [set(), {"3"}, {"3"}]
    assert not pathlib.Path(site.checkpoint(site.stream_name("bursts")), "state").exists()


def test_a_batch_of_bursts_is_read_once_for_its_times(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = [("a", str(m), start + dt.timedelta(minutes=m)) for m in (0, 10, 10, 20)] + [("a", "x", None), (None, "0", start), (None, "5", start)]
    batch = spark.createDataFrame(rows, "customer_id string, id string, event_time timestamp")
    reads, kind = [], type(batch)
    agg = kind.agg
    monkeypatch.setattr(kind, "agg", lambda df, *columns: reads.append(columns) or agg(df, *columns))
    found = burst_alerts(batch, batch, batch.where("id = '20'"), 1)
    assert len(reads) == 1 and [r.id for r in found.collect()] == ["10"]
    untimed = batch.where("event_time IS NULL")
    assert burst_alerts(untimed, batch, batch, 0).isEmpty()


def test_resent_transactions_count_once(spark, scratch):
    site = _site(scratch)
    site.declare_tables(spark)
    first = [("a", "1", _times(5)[0]), ("a", "1", _times(5)[0]), ("a", "2", "no time")]
    for version, wave in enumerate([first, [*first, ("a", "1", _times(70)[0]), ("b", "1", _times(5)[0])], first], start=1):
        site.table(spark, "bronze_txn").commit(_bronze_rows(spark, wave), version)
        layers.run_to_end(layers.start_silver(spark, site))
        layers.run_to_end(layers.start_unique_gold(spark, site))
    found = layers.current_live_counts(site.table(spark, "gold_txn_unique").read()).collect()
    assert {tuple(x) for x in found} == {("a", "2024-01-01-00", 1), ("a", None, 1), ("a", "2024-01-01-01", 1), ("b", "2024-01-01-00", 1)}


def test_tables_by_name_are_empty_at_first_and_keep_their_rows(spark, scratch):
    site = _site(scratch)
    database = "names_" + site.root[-6:]
    catalog.declare_by_name(spark, site, database)
    assert {x.filled for x in catalog.filled_columns(spark, database).collect()} == {0}
    for version in (1, 2):
        rows = spark.createDataFrame([("a", "2024-01-01-00", 2)], "customer_id string, event_hour string, no_of_txn long")
        site.table(spark, "gold_txn_live").commit(rows, version)
    for _ in range(2):
        assert [tuple(x) for x in catalog.read_by_name(spark, database, "gold_txn_live").collect()] == [("a", "2024-01-01-00", 4)]
        catalog.declare_by_name(spark, site, database)
