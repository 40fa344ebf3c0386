"""Jobs over commit history, stream positions, ingest log and recovery points."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerline.plans import lineage as ln
from tests.oracle import assert_same, spark_rows

CASES = [
    (ln.table_versions, ln.TABLE_VERSIONS_SQL),
    (ln.last_stream_commit, ln.LAST_STREAM_COMMIT_SQL),
    (ln.last_tagged_commit, ln.LAST_TAGGED_COMMIT_SQL),
    (ln.batch_source_position, ln.BATCH_SOURCE_POSITION_SQL),
    (ln.stream_run_history, ln.STREAM_RUN_HISTORY_SQL),
    (ln.ingest_batch_sizes, ln.INGEST_BATCH_SIZES_SQL),
    (ln.last_ingested_file, ln.LAST_INGESTED_FILE_SQL),
    (ln.tracker_copy_audit, ln.TRACKER_COPY_AUDIT_SQL),
    (ln.standby_lag, ln.STANDBY_LAG_SQL),
    (ln.layer_positions, ln.LAYER_POSITIONS_SQL),
    (ln.consistency_check, ln.CONSISTENCY_CHECK_SQL),
    (ln.resume_point, ln.RESUME_POINT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_tables, job, sql):
    assert_same(job(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_resume_point_fails_without_recovery_point(spark, small_tables):
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        ln.resume_point(spark, small_tables, site="nowhere").collect()
    assert "no recovery point" in str(err.value)


def test_full_backup_point_only_when_consistent(spark, small_tables):
    check = ln.consistency_check(spark, small_tables).collect()[0]
    point = spark_rows(ln.backup_all_layers_point(spark, small_tables))
    assert len(point) == (1 if check["consistent"] else 0)


def test_bronze_only_point_has_no_silver_or_gold(spark, small_tables):
    rows = ln.backup_bronze_only_point(spark, small_tables).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.primary_gold_version, r.primary_silver_version) == (-1, -1)
    assert (r.secondary_gold_version, r.secondary_silver_version) == (-1, -1)
    assert r.secondary_bronze_version >= 0
