"""Jobs over a site's own records: commit history, stream positions, ingest log and recovery points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import lineage
from ledgerline.recovery import points
from ledgerline.session import configure_for_scale, use_utc
from ledgerline.sources.tables import read_table


def _prepare(spark: SparkSession) -> SparkSession:
    return configure_for_scale(use_utc(spark))


def _logs(spark: SparkSession, tables_dir: str, at: dt.datetime | None):
    commits = lineage.as_of(read_table(spark, tables_dir, "commit_log"), "commit_time", at)
    offsets = lineage.as_of(read_table(spark, tables_dir, "stream_offsets"), "written_at", at)
    files = lineage.as_of(read_table(spark, tables_dir, "file_ingest_log"), "committed_at", at)
    return commits, offsets, files


def _positions(spark: SparkSession, tables_dir: str, at: dt.datetime | None) -> DataFrame:
    """Positions as of a time, for all main sites, also those without records by then."""
    return lineage.layer_positions(*_logs(spark, tables_dir, at), sites=read_table(spark, tables_dir, "commit_log"))


TABLE_VERSIONS_SQL = """
SELECT site, table_name, max(version) AS latest_version, count(*) AS commit_count,
       min(commit_time) AS first_commit_time, max(commit_time) AS last_commit_time
FROM commit_log GROUP BY 1, 2
"""


def table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site table's version history summary and latest version."""
    _prepare(spark)
    return lineage.table_versions(read_table(spark, tables_dir, "commit_log"))


LAST_STREAM_COMMIT_SQL = """
SELECT site, table_name, query_id, max(version) AS last_version, arg_max(epoch_id, version) AS batch_id,
       arg_max(commit_time, version) AS commit_time
FROM commit_log WHERE query_id IS NOT NULL GROUP BY 1, 2, 3
"""


def last_stream_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stream query that wrote a table: its newest version and that write's batch id."""
    _prepare(spark)
    return lineage.last_stream_commit(read_table(spark, tables_dir, "commit_log"))


LAST_TAGGED_COMMIT_SQL = """
WITH t AS (
  SELECT site, table_name, version, json_extract_string(user_metadata, '$.stream') AS stream,
         TRY_CAST(json_extract(user_metadata, '$.batch_id') AS BIGINT) AS batch_id
  FROM commit_log
  WHERE user_metadata IS NOT NULL AND json_valid(user_metadata)
    AND json_type(user_metadata) = 'OBJECT' AND json_type(user_metadata, '$.stream') = 'VARCHAR'
)
SELECT site, table_name, stream, max(version) AS version, arg_max(batch_id, version) AS batch_id
FROM t GROUP BY 1, 2, 3
"""


def last_tagged_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stream named in commit tags: the newest tagged commit's version and batch id."""
    _prepare(spark)
    return lineage.last_tagged_commit(read_table(spark, tables_dir, "commit_log"))


BATCH_SOURCE_POSITION_SQL = """
SELECT site, stream_name, query_id, batch_id,
       json_extract_string(source_offset, '$.reservoirId') AS reservoir_id,
       CAST(json_extract(source_offset, '$.reservoirVersion') AS BIGINT) AS source_version,
       CAST(json_extract(source_offset, '$.index') AS BIGINT) AS source_index,
       CAST(json_extract(source_offset, '$.isStartingVersion') AS BOOLEAN) AS is_starting,
       CAST(json_extract(source_offset, '$.index') AS BIGINT) = -1 AS whole_version
FROM stream_offsets
"""


def batch_source_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every batch of every table-reading stream: the upstream version and index read."""
    _prepare(spark)
    return lineage.batch_source_position(read_table(spark, tables_dir, "stream_offsets"))


STREAM_RUN_HISTORY_SQL = """
WITH r AS (
  SELECT site, stream_name, query_id, count(*) AS batches, min(batch_id) AS first_batch,
         max(batch_id) AS last_batch, min(written_at) AS started_at, max(written_at) AS last_written_at
  FROM stream_offsets GROUP BY 1, 2, 3
)
SELECT site, stream_name, query_id,
       CAST(row_number() OVER (PARTITION BY site, stream_name ORDER BY started_at, query_id) AS INTEGER) AS run_no,
       batches, first_batch, last_batch, started_at, last_written_at
FROM r
"""


def stream_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of each table-reading stream, so checkpoint resets are visible."""
    _prepare(spark)
    return lineage.stream_run_history(read_table(spark, tables_dir, "stream_offsets"))


INGEST_BATCH_SIZES_SQL = """
SELECT site, stream_name, batch_id, count(*) AS files, sum(file_size)::BIGINT AS bytes,
       min(regexp_extract(path, '[^/]*$')) AS first_file, max(regexp_extract(path, '[^/]*$')) AS last_file,
       max(committed_at) AS committed_at
FROM file_ingest_log GROUP BY 1, 2, 3
"""


def ingest_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landing files each ingest batch took."""
    _prepare(spark)
    return lineage.ingest_batch_sizes(read_table(spark, tables_dir, "file_ingest_log"))


LAST_INGESTED_FILE_SQL = """
WITH c AS (SELECT site, version, epoch_id FROM commit_log
           WHERE table_name = 'bronze_txn' AND operation = 'STREAMING UPDATE'),
m AS (
  SELECT c.site, c.version, c.epoch_id, arg_max(f.path, (f.committed_at, f.path)) AS best
  FROM c LEFT JOIN file_ingest_log f ON f.site = c.site AND f.batch_id <= c.epoch_id
  GROUP BY 1, 2, 3
)
SELECT site, version, epoch_id, regexp_extract(best, '[^/]*$') AS last_file FROM m
"""


def last_ingested_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each bronze version written by an ingest stream: the last landing file it covers."""
    _prepare(spark)
    return lineage.last_ingested_file(
        read_table(spark, tables_dir, "commit_log"), read_table(spark, tables_dir, "file_ingest_log")
    )


TRACKER_COPY_AUDIT_SQL = """
WITH g AS (SELECT DISTINCT site, table_name AS gold FROM commit_log WHERE table_name LIKE 'gold\\_%' ESCAPE '\\'),
s AS (SELECT t.*, g.gold FROM offset_tracker t LEFT JOIN g USING (site) WHERE t.site LIKE '%\\_standby' ESCAPE '\\'),
c AS (
  SELECT site, ingestion_file, 'bronze_txn' AS table_name, secondary_bronze_version AS secondary_version FROM s
  UNION ALL SELECT site, ingestion_file, 'silver_txn', secondary_silver_version FROM s
  UNION ALL SELECT site, ingestion_file, gold, secondary_gold_version FROM s
),
k AS (SELECT DISTINCT site, table_name, version FROM commit_log WHERE operation = 'CLONE')
SELECT c.site, c.ingestion_file, c.table_name, c.secondary_version, k.version IS NOT NULL AS copied
FROM c LEFT JOIN k ON k.site = c.site AND k.table_name = c.table_name AND k.version = c.secondary_version
WHERE c.secondary_version <> -1 AND c.table_name IS NOT NULL
"""


def tracker_copy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every copy a standby's recovery points claim was actually made."""
    _prepare(spark)
    return lineage.tracker_copy_audit(
        read_table(spark, tables_dir, "offset_tracker"), read_table(spark, tables_dir, "commit_log")
    )


STANDBY_LAG_SQL = """
WITH p AS (
  SELECT site, max((primary_bronze_version, ingestion_file, secondary_bronze_version)) AS best
  FROM offset_tracker WHERE site LIKE '%\\_main' ESCAPE '\\' GROUP BY site
),
h AS (SELECT site, max(version) AS head_version FROM commit_log
      WHERE table_name = 'bronze_txn' AND operation = 'STREAMING UPDATE' GROUP BY site),
n AS (SELECT DISTINCT site, regexp_extract(path, '[^/]*$') AS name FROM file_ingest_log)
SELECT p.site, p.best[2] AS ingestion_file, p.best[1] AS primary_bronze_version, h.head_version,
       h.head_version - p.best[1] AS versions_behind,
       (SELECT count(*) FROM n WHERE n.site = p.site AND n.name > p.best[2]) AS files_behind
FROM p LEFT JOIN h USING (site)
"""


def standby_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each main site's latest recovery point trails its current bronze."""
    _prepare(spark)
    return lineage.standby_lag(
        read_table(spark, tables_dir, "offset_tracker"),
        read_table(spark, tables_dir, "commit_log"),
        read_table(spark, tables_dir, "file_ingest_log"),
    )


_SINKS = """
sinks AS (
  SELECT site,
    max(version) FILTER (WHERE table_name = 'bronze_txn' AND operation = 'STREAMING UPDATE') AS bronze_sink,
    max(version) FILTER (WHERE table_name = 'silver_txn' AND operation = 'STREAMING UPDATE') AS silver_sink,
    max(version) FILTER (WHERE table_name LIKE 'gold\\_%' ESCAPE '\\' AND operation IN ('MERGE', 'STREAMING UPDATE'))
      AS gold_sink
  FROM commit_log GROUP BY site
),
pos AS (
  SELECT site, stream_name,
    CAST(json_extract(arg_max(source_offset, written_at), '$.reservoirVersion') AS BIGINT) AS source_version,
    CAST(json_extract(arg_max(source_offset, written_at), '$.index') AS BIGINT) AS source_index
  FROM stream_offsets GROUP BY 1, 2
),
ing AS (
  SELECT site, max((committed_at, regexp_extract(path, '[^/]*$')))[2] AS source_file FROM file_ingest_log GROUP BY 1
)"""

LAYER_POSITIONS_SQL = f"""
WITH {_SINKS},
sites AS (SELECT DISTINCT site FROM commit_log WHERE site LIKE '%\\_main' ESCAPE '\\'),
layers AS (SELECT site, layer, site || '_' || layer AS stream_name
           FROM sites, (VALUES ('bronze'), ('silver'), ('gold')) v(layer))
SELECT l.site, l.layer, l.stream_name,
       CASE WHEN l.layer = 'bronze' THEN ing.source_file END AS source_file,
       CASE WHEN l.layer <> 'bronze' THEN pos.source_version END AS source_version,
       CASE WHEN l.layer <> 'bronze' THEN pos.source_index END AS source_index,
       CASE l.layer WHEN 'bronze' THEN s.bronze_sink WHEN 'silver' THEN s.silver_sink ELSE s.gold_sink END
         AS sink_version
FROM layers l LEFT JOIN sinks s USING (site) LEFT JOIN pos USING (site, stream_name) LEFT JOIN ing USING (site)
"""


def layer_positions(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Each layer stream's source position and sink version at every main site."""
    _prepare(spark)
    return _positions(spark, tables_dir, at)


MAIN_SITE = "east_main"
STANDBY_SITE = "east_standby"
BRONZE_ONLY_MAIN = "west_main"
BRONZE_ONLY_STANDBY = "west_standby"

CONSISTENCY_CHECK_SQL = f"""
WITH {_SINKS}
SELECT s.bronze_sink, ps.source_version AS silver_source, ps.source_index AS silver_index, s.silver_sink,
       pg.source_version AS gold_source, pg.source_index AS gold_index, s.gold_sink,
       coalesce(ps.source_version = s.bronze_sink AND ps.source_index = -1
                AND pg.source_version = s.silver_sink AND pg.source_index = -1, false) AS consistent
FROM (SELECT '{MAIN_SITE}' AS site) x
LEFT JOIN sinks s USING (site)
LEFT JOIN pos ps ON ps.site = x.site AND ps.stream_name = x.site || '_silver'
LEFT JOIN pos pg ON pg.site = x.site AND pg.stream_name = x.site || '_gold'
"""


def consistency_check(
    spark: SparkSession, tables_dir: str, site: str = MAIN_SITE, at: dt.datetime | None = None
) -> DataFrame:
    """Whether a main site's silver read exactly what bronze wrote, and gold what silver wrote."""
    _prepare(spark)
    positions = _positions(spark, tables_dir, at)
    return lineage.consistency_check(positions, site).drop("ingestion_file")


RESUME_POINT_SQL = f"""
SELECT ingestion_file, primary_bronze_version, primary_gold_version, primary_silver_version,
       secondary_bronze_version, secondary_gold_version, secondary_silver_version
FROM offset_tracker WHERE site = '{STANDBY_SITE}'
ORDER BY primary_bronze_version DESC, ingestion_file DESC, secondary_bronze_version DESC,
         primary_gold_version DESC, primary_silver_version DESC, secondary_gold_version DESC,
         secondary_silver_version DESC
LIMIT 1
"""


def resume_point(spark: SparkSession, tables_dir: str, site: str = STANDBY_SITE) -> DataFrame:
    """The one recovery point a standby resumes from; fails clearly when there is none."""
    _prepare(spark)
    return points.resume_point(read_table(spark, tables_dir, "offset_tracker"), site)


def backup_all_layers_point(
    spark: SparkSession, tables_dir: str, main: str = MAIN_SITE, at: dt.datetime | None = None
) -> DataFrame:
    """The recovery point a full backup of ``main`` would record: one row when the layers are
    consistent, none otherwise."""
    _prepare(spark)
    positions = _positions(spark, tables_dir, at)
    return points.full_backup_point(lineage.consistency_check(positions, main))


def backup_bronze_only_point(
    spark: SparkSession, tables_dir: str, main: str = BRONZE_ONLY_MAIN, at: dt.datetime | None = None
) -> DataFrame:
    """The recovery point a bronze-only backup of ``main`` would record (silver and gold -1)."""
    _prepare(spark)
    positions = _positions(spark, tables_dir, at)
    return points.bronze_backup_point(positions, main)



FAILOVER_FILE_AUDIT_SQL = """
WITH points AS (SELECT site, replace(site, '_standby', '_main') AS main, max(primary_bronze_version) AS last
                FROM offset_tracker WHERE site LIKE '%\\_standby' ESCAPE '\\' GROUP BY site),
cuts AS (SELECT p.*, (SELECT max(commit_time) FROM commit_log c
                      WHERE c.site = p.main AND table_name = 'bronze_txn' AND version <= p.last) AS cut FROM points p),
taken AS (SELECT site AS taken_by, split_part(path, '/', -1) AS file_name, committed_at FROM file_ingest_log)
SELECT site, file_name, count(*) FILTER (WHERE taken_by = main AND committed_at <= cut) AS copied,
       count(*) FILTER (WHERE taken_by = site) AS resumed
FROM taken JOIN cuts ON taken_by IN (site, main) GROUP BY ALL HAVING copied + resumed <> 1
"""


def failover_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that a failover lost so far or took twice, per standby."""
    _prepare(spark)
    tables = (read_table(spark, tables_dir, name) for name in ("offset_tracker", "commit_log", "file_ingest_log"))
    return lineage.failover_file_audit(*tables)
