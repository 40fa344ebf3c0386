"""Verdicts, thresholds, sketches, samples and the fraud model."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.operators import model, reviews as rv
from ledgerline.plans import reviews as rp
from ledgerline.plans.sqltext import HOUR, TIMED
from ledgerline.schemas import LANDING_FIELDS
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    (rp.review_labels_current, rp.REVIEW_LABELS_CURRENT_SQL),
    (rp.flag_review_precision, rp.FLAG_REVIEW_PRECISION_SQL),
    (rp.fraud_threshold_fit, rp.FRAUD_THRESHOLD_FIT_SQL),
    (rp.approx_heavy_customers, rp.APPROX_HEAVY_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_threshold_fit_without_fraud_labels(spark):
    labelled = spark.createDataFrame([(False, 3), (False, 1)], "is_fraud boolean, no_of_txn long")
    row = rv.fit_threshold(labelled).collect()[0]
    assert row.threshold is None and row.f1 is None and row.labelled == 2


def test_threshold_fit_picks_smallest_best(spark):
    labelled = spark.createDataFrame(
        [(True, 3), (True, 4), (False, 1), (False, 2), (False, 0)], "is_fraud boolean, no_of_txn long"
    )
    row = rv.fit_threshold(labelled).collect()[0]
    assert row.threshold == 2 and row.f1 == 1.0


def _exact_hourly_customers(tables):
    sql = f"WITH {TIMED} SELECT {HOUR}, count(DISTINCT customer_id) FROM timed GROUP BY 1"
    return dict(duck(tables).execute(sql).fetchall())


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_approx_hourly_active_customers_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = _exact_hourly_customers(tables)
    got = dict(spark_rows(rp.approx_hourly_active_customers(spark, tables)))
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_approx_count_quantiles_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    sql = f"WITH {TIMED} SELECT count(*) FROM timed GROUP BY customer_id, {HOUR}"
    values = sorted(r[0] for r in duck(tables).execute(sql).fetchall())
    n = len(values)
    for q, v in spark_rows(rp.approx_count_quantiles(spark, tables)):
        assert v in values
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_sampled_audit_rows_counts_and_membership(spark, request, which):
    tables = request.getfixturevalue(which)
    sql = f"WITH {TIMED} SELECT {HOUR}, source_file, id, customer_id, ts FROM timed"
    population = Counter(spark_rows_from(duck(tables).execute(sql).fetchall()))
    per_hour = Counter(r[0] for r in population.elements())
    sample = Counter(spark_rows(rp.sampled_audit_rows(spark, tables)))
    got_per_hour = Counter(r[0] for r in sample.elements())
    assert got_per_hour == Counter({h: min(5, n) for h, n in per_hour.items()})
    for row, k in sample.items():
        assert population[row] >= k


def spark_rows_from(records):
    from tests.oracle import rows_of

    return rows_of(records)


def test_fraud_model_beats_chance_on_held_out_hours(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scored = rp.fraud_score_model(spark, tables)
    assert set(model.FEATURES) <= set(scored.columns) and "fraud_score" in scored.columns
    timed = rp.timed_rows(spark, tables)
    hours = model.hour_features(timed)
    verdicts = rv.current_reviews(rp.read_table(spark, tables, "fraud_reviews")).where(
        F.col("outcome").isNotNull()
    ).select("customer_id", "event_hour", (F.col("outcome") == "fraud").cast("double").alias("label"))
    labelled = verdicts.join(hours, ["customer_id", "event_hour"], "left").fillna(0.0, model.FEATURES)
    train, test = labelled.randomSplit([0.7, 0.3], seed=11)
    fitted = model.fit_fraud_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score").evaluate(
        model.score(fitted, test)
    )
    assert auc > 0.6


def test_fraud_model_computes_its_features_once(spark, scratch):
    # Made-up transactions and verdicts: customers a and b in one hour, c two hours later.
    rows = [("f.csv", dt.datetime(2023, 1, 1, 3), who, str(n), f"2023-01-01T0{hour}:00:0{n}.000Z")
            for who, count, hour in (("a", 5, 0), ("b", 1, 0), ("c", 2, 2)) for n in range(count)]
    landing = spark.createDataFrame(rows, "source_file STRING, landed_at TIMESTAMP, customer_id STRING, id STRING, event_time STRING")
    landing.select("*", *[F.lit("1").alias(c) for c in LANDING_FIELDS if c not in landing.columns]).write.parquet(f"{scratch}/txn_landing.parquet")
    verdicts = [("1", "a", "2023-01-01-00", "fraud", *[dt.datetime(2023, 1, 2)] * 2), ("2", "b", "2023-01-01-00", "legit", *[dt.datetime(2023, 1, 2)] * 2)]
    columns = "review_id STRING, customer_id STRING, event_hour STRING, outcome STRING, opened_at TIMESTAMP, closed_at TIMESTAMP"
    spark.createDataFrame(verdicts, columns).write.parquet(f"{scratch}/fraud_reviews.parquet")
    scored = rp.fraud_score_model(spark, scratch)
    assert {r.customer_id: (r.no_of_txn, r.label) for r in scored.collect()} == {"a": (5, 1), "b": (1, 0), "c": (2, None)}
    assert not [f for f in scored.inputFiles() if "txn_landing" in f]
