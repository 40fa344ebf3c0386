"""The layer streams: landing -> bronze -> silver -> live gold / window gold / alerts.

Every stream writes through ``foreachBatch`` into a versioned table, as
version ``base + 1 + batch_id``. The base is fixed when a stream first starts
on a checkpoint (the sink's latest version then: 0 for a new table, the copied
version on a standby) and saved beside the checkpoint. A batch that Spark
replays after a failure maps to the same version, finds it committed, reads the
batch for its state, if it has any, and writes nothing, so no row is lost or written twice. After the data, each batch
leaves one audit record: stream, batch id, sink version, the source position
it had read up to and its tag.

Continuous runs and catch-up (``availableNow``) runs of the same layer share
one checkpoint, so either can continue where the other stopped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import hour_label
from ledgerline.operators.cleanse import quarantine_bad_rows, silver_cleanse
from ledgerline.operators.counts import hourly_txn_counts
from ledgerline.recovery.cursor import files_not_ingested
from ledgerline.sources.landing_csv import read_landing_files
from ledgerline.streaming.bursts import burst_alerts
from ledgerline.streaming.site import Site
from ledgerline.streaming.versioned import FileSystem, VersionedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATENESS = "60 minutes"
WINDOW = "60 minutes"
MAX_FILES_PER_BATCH = 3

AUDIT_SCHEMA = "query_id STRING, sink_version BIGINT, source_position STRING, tag STRING, row_count BIGINT"


@dataclass(frozen=True)
class Trigger:
    """How a run ends: ``continuous`` keeps polling; ``catch_up`` processes what is pending, then stops.

    A continuous run starts the next batch as soon as the last one ends
    (Spark's default trigger); set ``interval`` to batch on a fixed clock.
    """

    kind: str = "catch_up"
    interval: str = "0 seconds"

    def apply(self, writer):
        if self.kind == "catch_up":
            return writer.trigger(availableNow=True)
        if self.kind == "continuous":
            return writer.trigger(processingTime=self.interval)
        raise ValueError("trigger kind must be 'catch_up' or 'continuous'")


CATCH_UP = Trigger("catch_up")
CONTINUOUS = Trigger("continuous")


def enable_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large state spills to local disk instead of the JVM heap.

    Must be set before a checkpoint's first run; the checkpoint then fixes it.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _fixed_at_first_start(spark: SparkSession, site: Site, stream: str, name: str, value: Callable[[], int]) -> int:
    """A number that belongs to a stream's checkpoint: found at the first start, then read back."""
    fs = FileSystem(spark, site.root)
    path = f"{site.stream_meta(stream)}/{name}"
    if fs.exists(path):
        return int(fs.read_text(path).strip())
    number = value()
    fs.mkdirs(site.stream_meta(stream))
    fs.write_text(path, str(number))
    return number


def version_base(spark: SparkSession, site: Site, stream: str, sink: VersionedTable) -> int:
    """The version base of a stream's checkpoint, fixed at its first start."""
    return _fixed_at_first_start(spark, site, stream, "version_base", lambda: sink.latest_version(default=0))


def _audit_path(site: Site, stream: str, batch_id: int) -> str:
    return f"{site.audit}/stream={stream}/batch_id={batch_id}/record.json"


def _write_audit(spark: SparkSession, site: Site, stream: str, batch_id: int, record: dict) -> None:
    """Write one audit record, atomically and only once per (stream, batch)."""
    fs = FileSystem(spark, site.audit)
    target = _audit_path(site, stream, batch_id)
    if fs.exists(target):
        return
    staging = f"{site.audit}/_staging/{stream}-{batch_id}-{uuid.uuid4().hex}.json"
    fs.write_text(staging, json.dumps(record))
    fs.mkdirs(target.rsplit("/", 1)[0])
    if not fs.rename(staging, target):
        fs.delete(staging)


def read_audit(spark: SparkSession, site: Site) -> DataFrame:
    """The audit records of a site: one per committed batch of each stream."""
    FileSystem(spark, site.audit).mkdirs(site.audit)
    schema = AUDIT_SCHEMA + ", stream STRING, batch_id BIGINT"
    return spark.read.schema(schema).json(site.audit)


Position = Callable[[DataFrame, int], "tuple[str | None, int | None]"]


def _versioned_sink(
    spark: SparkSession,
    site: Site,
    stream: str,
    sink: VersionedTable,
    build: Callable[[DataFrame, int], DataFrame],
    position: Position,
    tag: bool = False,
    stateful: bool = False,
    read_twice: bool = False,
) -> Callable[[DataFrame, int], None]:
    """The function that commits each batch. A batch is only kept in memory when ``build`` has to read it twice."""
    base = version_base(spark, site, stream, sink)
    fs = FileSystem(spark, site.audit)

    def version_before(batch_id: int) -> int:
        """The newest version when the batch began, by the audit record of the batch before it."""
        if batch_id == 0:
            return base
        record = _audit_path(site, stream, batch_id - 1)
        if fs.exists(record):
            return json.loads(fs.read_text(record))["sink_version"]
        return max((v for v in sink.versions() if v < base + 1 + batch_id), default=0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = base + 1 + batch_id
        written = sink.has_version(version)
        if written and stateful:
            # Counts and watermarks in stream state only move on if a batch replayed after a failure is read to its end.
            batch.write.format("noop").mode("overwrite").save()
        elif not written:
            if read_twice:
                batch.persist()
            try:
                rows = build(batch, version)
                written = rows is not None and sink.commit(rows, version, skip_empty=True)
            finally:
                if read_twice:
                    batch.unpersist()
        if fs.exists(_audit_path(site, stream, batch_id)):
            return
        source_position, row_count = position(batch, version)
        record = {
            "sink_version": version if written else version_before(batch_id),
            "source_position": source_position,
            "tag": json.dumps({"stream": stream, "batch_id": batch_id}) if tag else None,
            "row_count": row_count,
        }
        _write_audit(spark, site, stream, batch_id, record)

    return handle


def _of_versions(commit: Callable[[list[int], int], None]) -> Callable[[DataFrame, int], None]:
    """``commit`` for batches of ``stream_versions``: it gets the versions in ascending order."""
    return lambda batch, batch_id: commit(sorted({r.version for r in batch.collect()}), batch_id)


def _max_version_position(batch: DataFrame, version: int) -> tuple[str | None, None]:
    # Taken on the batch as read, before any filtering, so a version whose rows
    # are all dropped still counts as read. Versions are folder names, so no data is read for it.
    v = batch.agg(F.max("version")).first()[0]
    return (None if v is None else json.dumps({"version": int(v)})), None


def _no_position(batch: DataFrame, version: int) -> tuple[None, None]:
    return None, None


def _start(writer, trigger: Trigger, name: str, checkpoint: str) -> StreamingQuery:
    return trigger.apply(writer.queryName(name).option("checkpointLocation", checkpoint)).start()


# -- bronze ----------------------------------------------------------------------


def landing_files(spark: SparkSession, landing_dir: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """New landing files as a stream of their paths, at most ``max_files`` per batch; contents aren't read here."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("maxFilesPerTrigger", max_files)
        .load(landing_dir)
        .select("path")
    )


def _file_name(path: str) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _held_files(spark: SparkSession, site: Site, stream: str, bronze: VersionedTable) -> DataFrame:
    """The landing files that bronze held when the stream first started, listed once and saved beside its version base."""
    path = f"{site.stream_meta(stream)}/held_files"
    if not FileSystem(spark, path).exists(f"{path}/_SUCCESS"):
        held = bronze.read(upto=version_base(spark, site, stream, bronze)).select("source_file")
        held.where("source_file IS NOT NULL").distinct().write.mode("overwrite").parquet(path)
    return spark.read.schema("source_file STRING").parquet(path)


def start_bronze(spark: SparkSession, site: Site, trigger: Trigger = CATCH_UP, after_file: str | None = None,
                 max_files: int = MAX_FILES_PER_BATCH, only_missing: bool = False, empty_text: bool = True) -> StreamingQuery:
    """Ingest landing files into bronze, one version per batch, restart-safe.

    Each batch reads its few files by their own headers, so files with swapped
    or added columns lose and misplace nothing; every column name seen is
    saved with the site. Two ways to continue from copied tables: ``after_file``
    takes only files named after the cursor of a recovery point;
    ``only_missing`` takes every file that the copied bronze doesn't hold,
    also one that came late under an earlier name. ``empty_text`` keeps a
    quoted empty field as empty text instead of null.
    """
    stream = site.stream_name("bronze")
    sink = site.table(spark, "bronze_txn")
    site.declare_tables(spark)
    source = landing_files(spark, site.landing, max_files)
    if after_file is not None:
        source = source.where(_file_name("path") > F.lit(after_file))
    if only_missing:
        source = files_not_ingested(source.withColumn("source_file", _file_name("path")), _held_files(spark, site, stream, sink))

    def build(paths: list[str], version: int) -> DataFrame | None:
        return read_landing_files(spark, paths, site.schema_location, empty_text) if paths else None

    def position(paths: list[str], version: int) -> tuple[str | None, None]:
        return (json.dumps({"file": max(p.rsplit("/", 1)[-1] for p in paths)}) if paths else None), None

    commit = _versioned_sink(spark, site, stream, sink, build, position)

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit(sorted(r.path for r in batch.collect()), batch_id)

    return _start(source.writeStream.foreachBatch(handle), trigger, stream, site.checkpoint(stream))


# -- silver ----------------------------------------------------------------------


def start_silver(spark: SparkSession, site: Site, trigger: Trigger = CATCH_UP,
                 after_version: int | None = None, quarantine: bool = True) -> StreamingQuery:
    """Clean bronze into silver, one version per batch; same code for continuous and catch-up runs.

    With ``quarantine``, each batch also writes its rows with problems (missing
    keys, unreadable time, amount or balances) to the quarantine table under
    the same version. Rows whose only problems are unreadable values still
    reach silver; the quarantine is a record next to it.
    """
    stream = site.stream_name("silver")
    site.declare_tables(spark)
    bronze = site.table(spark, "bronze_txn")
    sink = site.table(spark, "silver_txn")
    held = site.table(spark, "quarantine_txn")

    def build(versions: list[int], version: int) -> DataFrame:
        batch = bronze.read_versions(versions)
        if quarantine:
            held.commit(quarantine_bad_rows(batch), version)
        return silver_cleanse(batch.drop("version"))

    def position(versions: list[int], version: int) -> tuple[str | None, None]:
        # By what bronze holds, so a version whose rows are all dropped still counts as read.
        newest = bronze.newest_with_rows(versions)
        return (None if newest is None else json.dumps({"version": newest})), None

    handle = _of_versions(_versioned_sink(spark, site, stream, sink, build, position))
    source = bronze.stream_versions(after=after_version)
    return _start(source.writeStream.foreachBatch(handle), trigger, stream, site.checkpoint(stream))


# -- live gold ------------------------------------------------------------------


def current_live_counts(gold: DataFrame) -> DataFrame:
    """The live totals: per key, the sum of what the versions of live gold add."""
    return gold.groupBy("customer_id", "event_hour").agg(F.sum("no_of_txn").alias("no_of_txn"))


def start_live_gold(spark: SparkSession, site: Site, trigger: Trigger = CATCH_UP,
                    after_version: int | None = None) -> StreamingQuery:
    """Add each silver batch's hourly counts to live gold.

    A version of live gold holds the counts of its own batch, and
    ``current_live_counts`` adds the versions up. A batch never reads what is
    stored, so its cost doesn't grow with the table, and totals stay right when
    a key spreads over many batches and after a failover, when no state exists.
    Each write is tagged with the stream name and batch id.
    """
    stream = site.stream_name("gold")
    site.declare_tables(spark)
    source = site.table(spark, "silver_txn").read_stream(after=after_version)
    gold = site.table(spark, "gold_txn_live")
    handle = _versioned_sink(spark, site, stream, gold, lambda b, v: hourly_txn_counts(b), _max_version_position, tag=True)
    return _start(source.writeStream.foreachBatch(handle), trigger, stream, site.checkpoint(stream))


def start_unique_gold(spark: SparkSession, site: Site, trigger: Trigger = CATCH_UP,
                      after_version: int | None = None) -> StreamingQuery:
    """Count every transaction once per customer and hour, however often and however late files resend it.

    Stream state (in RocksDB) remembers each (customer, hour, id) for good, so
    it grows with the transactions, not with their copies. A version holds
    what its batch adds; ``current_live_counts`` adds the versions up.
    """
    enable_rocksdb_state(spark)
    stream = site.stream_name("unique")
    site.declare_tables(spark)
    source = site.table(spark, "silver_txn").read_stream(after=after_version)
    keys = source.select("customer_id", hour_label("event_time").alias("event_hour"), "id")
    gold = site.table(spark, "gold_txn_unique")

    def build(batch: DataFrame, version: int) -> DataFrame:
        return batch.groupBy("customer_id", "event_hour").agg(F.count(F.lit(1)).alias("no_of_txn"))

    handle = _versioned_sink(spark, site, stream, gold, build, _no_position, stateful=True)
    writer = keys.dropDuplicates().writeStream.outputMode("append").foreachBatch(handle)
    return _start(writer, trigger, stream, site.checkpoint(stream))


# -- window gold ----------------------------------------------------------------


def windowed_counts(silver: DataFrame, lateness: str = LATENESS, size: str = WINDOW) -> DataFrame:
    """Watermarked tumbling counts per customer: a window is emitted once, when the watermark passes its end."""
    return (
        silver.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", size), "customer_id")
        .agg(F.count(F.lit(1)).alias("no_of_txn"))
        .select(F.col("window.start").alias("start_time"), "customer_id", "no_of_txn")
    )


def start_window_gold(spark: SparkSession, site: Site, trigger: Trigger = CATCH_UP,
                      after_version: int | None = None) -> StreamingQuery:
    """Write each closed 60-minute window once; open windows wait in state for a later run."""
    enable_rocksdb_state(spark)
    stream = site.stream_name("window")
    site.declare_tables(spark)
    source = site.table(spark, "silver_txn").read_stream(after=after_version)
    sink = site.table(spark, "gold_txn_window")
    handle = _versioned_sink(spark, site, stream, sink, lambda b, v: b, _no_position, stateful=True)
    writer = windowed_counts(source).writeStream.outputMode("append").foreachBatch(handle)
    return _start(writer, trigger, stream, site.checkpoint(stream))


# -- alerts ---------------------------------------------------------------------


def running_counts(silver: DataFrame) -> DataFrame:
    """Hourly counts kept in stream state; in update mode each batch emits the new
    total of every key it changed. There is no watermark, so late rows always count
    and the state holds one row per customer-hour (kept in RocksDB)."""
    return silver.groupBy("customer_id", hour_label("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("no_of_txn")
    )


def start_fraud_alerts(spark: SparkSession, site: Site, threshold: int, trigger: Trigger = CATCH_UP,
                       after_version: int | None = None) -> StreamingQuery:
    """Raise one alert per customer-hour, in the batch where its running count first exceeds ``threshold``.

    Running counts live in the state store (update mode emits each changed
    key's new total); a batch alerts the keys above the threshold that have
    no alert yet. Counts only grow, so each key alerts exactly once.
    """
    enable_rocksdb_state(spark)
    stream = site.stream_name("alerts")
    site.declare_tables(spark)
    source = site.table(spark, "silver_txn").read_stream(after=after_version)
    alerts = site.table(spark, "fraud_alerts")
    running = running_counts(source.where(F.col("event_time").isNotNull())).where(F.col("no_of_txn") > F.lit(threshold))

    def build(batch: DataFrame, version: int) -> DataFrame:
        over = batch.select("customer_id", "event_hour")
        first, last = over.agg(F.min("event_hour"), F.max("event_hour")).first()
        in_span = F.col("event_hour").between(F.lit(first), F.lit(last))
        raised = alerts.read(upto=version - 1).where(in_span).select("customer_id", "event_hour")
        return over.join(raised, ["customer_id", "event_hour"], "left_anti")

    handle = _versioned_sink(spark, site, stream, alerts, build, _no_position, stateful=True, read_twice=True)
    writer = running.writeStream.outputMode("update").foreachBatch(handle)
    return _start(writer, trigger, stream, site.checkpoint(stream))


def start_burst_alerts(spark: SparkSession, site: Site, threshold: int, trigger: Trigger = CATCH_UP,
                       after_version: int | None = None) -> StreamingQuery:
    """Alert each transaction once, when its customer has made more than ``threshold`` in the hour that ends with it.

    Unlike hourly counts this also catches bursts that cross a clock hour. A
    transaction that arrives late counts for the later ones within its hour.
    Each batch is counted together with the silver rows stored up to it, so
    nothing is kept in stream state. Rows up to the ``after_version`` of the
    first start never count.
    """
    stream = site.stream_name("bursts")
    site.declare_tables(spark)
    silver, alerts = site.table(spark, "silver_txn"), site.table(spark, "burst_alerts")
    source = silver.stream_versions(after=after_version)
    left_out = _fixed_at_first_start(spark, site, stream, "after_version", lambda: -1 if after_version is None else after_version)

    def build(versions: list[int], version: int) -> DataFrame | None:
        if not versions:
            return None
        stored = silver.read(upto=versions[-1]).where(F.col("version") > F.lit(left_out))
        return burst_alerts(silver.read_versions(versions), stored, alerts.read(upto=version - 1).drop("version"), threshold)

    handle = _of_versions(_versioned_sink(spark, site, stream, alerts, build, _no_position))
    return _start(source.writeStream.foreachBatch(handle), trigger, stream, site.checkpoint(stream))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a catch-up run to stop, or drain a continuous run and stop it."""
    if query.isActive:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
