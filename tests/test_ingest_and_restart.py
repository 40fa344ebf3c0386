"""Landing files with changed headers, restarts after a crash, and exports that Spark would split."""

import datetime as dt
import json
import os
import pathlib

import pytest

from ledgerline.operators.reviews import fit_threshold
from ledgerline.plans import lineage
from ledgerline.schemas import LANDING_FIELDS
from ledgerline.streaming import layers
from tests.test_streaming import _bronze_rows, _site


def test_bronze_follows_each_files_header(spark, scratch):
    # Landing rows made up for the test: each value names its column.
    site = _site(scratch)
    swapped = [LANDING_FIELDS[1], LANDING_FIELDS[0], *LANDING_FIELDS[2:]]
    layouts = {"2024-01-01-00.csv": LANDING_FIELDS, "2024-01-01-01.csv": swapped, "2024-01-01-02.csv": [*LANDING_FIELDS, "channel"]}
    os.makedirs(site.landing)
    for name, columns in layouts.items():
        mark = "\ufeff" if columns is swapped else ""
        lines = [mark + ",".join(columns), ",".join(f'"{c}, {name}"' for c in columns), "broken,line"]
        pathlib.Path(site.landing, name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    pathlib.Path(site.landing, "2024-01-01-03.csv").write_text("")
    layers.run_to_end(layers.start_bronze(spark, site))
    rows = site.table(spark, "bronze_txn").read().collect()
    assert len(rows) == 6
    for row in rows:
        if row["_rescued_data"] == "broken,line":
            continue
        assert all(row[c] == f"{c}, {row.source_file}" for c in LANDING_FIELDS)
        extra = json.loads(row["_rescued_data"]) if row["_rescued_data"] else {}
        assert extra == ({"channel": f"channel, {row.source_file}"} if row.source_file == "2024-01-01-02.csv" else {})


@pytest.mark.parametrize("audited", [True, False])
def test_windows_survive_a_crash_before_the_batch_is_committed(spark, scratch, audited):
    # Batches made up for the test; the last one closes the first window.
    batches = [[("a", "1", "2024-01-01T00:05:00.000Z")], [("b", "2", "2024-01-01T04:00:00.000Z")], [("b", "3", "2024-01-01T08:00:00.000Z")]]

    def windows(crash: bool) -> set:
        site = _site(scratch, "west_main")
        site.declare_tables(spark)
        for version, rows in enumerate(batches, start=1):
            site.table(spark, "bronze_txn").commit(_bronze_rows(spark, rows), version)
            layers.run_to_end(layers.start_silver(spark, site))
            layers.run_to_end(layers.start_window_gold(spark, site))
            if crash:
                commits = pathlib.Path(site.checkpoint(site.stream_name("window")), "commits")
                last = max((int(x.name) for x in commits.iterdir() if x.name.isdigit()))
                for name in (str(last), f".{last}.crc"):
                    (commits / name).unlink(missing_ok=True)
                if not audited:
                    for record in pathlib.Path(site.audit, f"stream={site.stream_name('window')}", f"batch_id={last}").iterdir():
                        record.unlink()
                layers.run_to_end(layers.start_window_gold(spark, site))
        return {(r.start_time, r.customer_id, r.no_of_txn) for r in site.table(spark, "gold_txn_window").read().collect()}

    assert windows(crash=True) == windows(crash=False) != set()


def test_threshold_fit_with_a_very_large_count(spark):
    rows = [("a", "h", False, 2), ("b", "h", True, 30_000_000), ("c", "h", False, 0)]
    found = fit_threshold(spark.createDataFrame(rows, "customer_id string, event_hour string, is_fraud boolean, no_of_txn long")).first()
    assert (found.threshold, found.f1, found.labelled) == (2, 1.0, 3)


def test_positions_list_every_main_site_at_any_time(spark, small_tables):
    rows = lineage.layer_positions(spark, small_tables, dt.datetime(2000, 1, 1)).collect()
    assert len(rows) == 6 and all(r.sink_version is None for r in rows)
