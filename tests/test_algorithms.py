"""Distributed algorithms against brute force on small made-up rows with edge cases."""

import datetime as dt
import random

from ledgerline.operators.lateness import landing_files_out_of_order
from ledgerline.operators.ranking import global_row_number
from ledgerline.operators.trailing import trailing_counts
from pyspark.sql import functions as F

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_trailing_counts_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        customer = "hot" if i % 3 else rng.choice(["a", "b", " a", "A"])
        ms = rng.choice([0, 59_999, 60_000, 3_600_000, 3_599_999, 3_600_001]) + rng.randrange(0, 4) * 3_600_000
        ms += rng.randrange(0, 7_200_000) if i % 2 else 0
        rows.append((str(i), customer, BASE + dt.timedelta(milliseconds=ms)))
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "id string, customer_id string, event_time timestamp")
    got = sorted((r.id, r.trailing_count) for r in trailing_counts(df).collect())
    hour = dt.timedelta(hours=1)
    want = sorted(
        (i, sum(1 for _, c2, t2 in rows if c2 == c and t - hour < t2 <= t)) for i, c, t in rows
    )
    assert got == want


def test_trailing_counts_with_coarse_slots(spark):
    rows = [("1", "a", BASE), ("2", "a", BASE + dt.timedelta(minutes=59, seconds=59)),
            ("3", "a", BASE + dt.timedelta(hours=1)), ("4", "a", BASE + dt.timedelta(hours=1, milliseconds=1))]
    df = spark.createDataFrame(rows, "id string, customer_id string, event_time timestamp")
    got = dict((r.id, r.trailing_count) for r in trailing_counts(df, slot_seconds=600).collect())
    assert got == {"1": 1, "2": 2, "3": 2, "4": 3}


def test_out_of_order_files_match_brute_force(spark):
    rng = random.Random(9)
    files = []
    for h in range(60):
        for shard in range(rng.randrange(1, 4)):
            name = f"2023-01-{1 + h // 24:02d}-{h % 24:02d}_{shard:04d}.csv"
            landed = BASE + dt.timedelta(hours=h + 1, minutes=rng.randrange(0, 50))
            if rng.random() < 0.1:
                landed += dt.timedelta(hours=rng.randrange(1, 30))
            files.append((name, landed))
    files.append(("2023-01-03-00_0009.csv", files[0][1]))  # same arrival as another file
    rows = [(n, t) for n, t in files for _ in range(rng.randrange(1, 3))]
    df = spark.createDataFrame(rows, "source_file string, landed_at timestamp")
    got = sorted((r.source_file, r.overtaken_by, r.rows) for r in landing_files_out_of_order(df).collect())
    counts = {}
    for n, _ in rows:
        counts[n] = counts.get(n, 0) + 1
    want = []
    for n, t in files:
        k = sum(1 for n2, t2 in files if n2 > n and t2 < t)
        if k:
            want.append((n, k, counts[n]))
    assert got == sorted(want)


def test_global_row_number_is_gapless_in_order(spark):
    rng = random.Random(3)
    names = sorted({f"2023-01-01-{rng.randrange(0, 24):02d}_{rng.randrange(0, 9999):04d}" for _ in range(300)})
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = global_row_number(df, F.substring("name", 1, 13), [F.col("name")]).collect()
    assert sorted((r.position, r.name) for r in out) == list(enumerate(names, start=1))
