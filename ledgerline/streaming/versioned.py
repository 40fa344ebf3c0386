"""Versioned Parquet tables: one ``version=N`` folder per commit.

A table is a folder of ``version=N`` partitions. A commit writes its rows to a
hidden staging folder and renames it to ``version=N`` in one step, so readers
(batch or streaming) see either the whole commit or nothing. A version that
already exists is never rewritten: writing it again is a replay and is
skipped, which makes every micro-batch write idempotent. Downstream streams
read the folder with Spark's file source and pick up each new version once.

The rename must be atomic, as on HDFS or a local disk. On object stores put
an open table format behind this class instead.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schemas import with_version

_VERSION_DIR = re.compile(r"^version=(-?\d+)$")

LISTING_TASKS = 24
HEADER_THREADS = 16


def list_in_few_tasks(spark: SparkSession) -> None:
    """Share the listing of a table's version folders among a few tasks.

    Spark starts one task per folder by default, each with its own result, and
    a stream lists its table anew for every batch and every poll.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)


class FileSystem:
    """The few Hadoop file-system calls the tables need (works for any Hadoop-supported store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self.path(src), self.path(dst)))

    def delete(self, p: str) -> None:
        self._fs.delete(self.path(p), True)

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def list_files(self, p: str) -> list[tuple[str, int]]:
        """(full path, length) of the plain files directly under ``p``."""
        if not self.exists(p):
            return []
        return [(s.getPath().toString(), s.getLen()) for s in self._fs.listStatus(self.path(p)) if s.isFile()]

    def has_parquet_rows(self, folder: str) -> bool:
        """Whether a Parquet folder holds any row, by its files' footers: no Spark job runs, and the first file mostly tells."""
        parquet = self._jvm.org.apache.parquet.hadoop
        for p, _ in self.list_files(folder):
            if p.endswith(".parquet"):
                reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(self.path(p), self._conf))
                rows = reader.getRecordCount()
                reader.close()
                if rows:
                    return True
        return False

    def set_mtime(self, p: str, millis: int) -> None:
        self._fs.setTimes(self.path(p), int(millis), -1)

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def first_lines(self, paths: list[str]) -> list[str | None]:
        """The first line of each text file, or None if it is empty; several files are opened at a time."""
        reader_of, stream_of = self._jvm.java.io.BufferedReader, self._jvm.java.io.InputStreamReader

        def first(p: str) -> str | None:
            reader = reader_of(stream_of(self._fs.open(self.path(p)), "UTF-8"))
            line = reader.readLine()
            reader.close()
            return line

        with ThreadPoolExecutor(max_workers=HEADER_THREADS) as pool:
            return list(pool.map(first, paths))

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


class VersionedTable:
    """A Parquet table whose commits are numbered ``version=N`` folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark, self.path)

    # -- layout ----------------------------------------------------------------

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def create(self) -> VersionedTable:
        """Create the (empty) table folder if missing; an empty table reads as no rows."""
        self.fs.mkdirs(self.path)
        return self

    def versions(self) -> list[int]:
        """Committed versions, ascending (from folder names; no data is read)."""
        found = []
        for name in self.fs.list_names(self.path):
            m = _VERSION_DIR.match(name)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def latest_version(self, default: int = 0) -> int:
        v = self.versions()
        return v[-1] if v else default

    def has_version(self, version: int) -> bool:
        return self.fs.exists(self.version_path(version))

    # -- writes ----------------------------------------------------------------

    def commit(self, rows: DataFrame, version: int, skip_empty: bool = False) -> bool:
        """Write ``rows`` as ``version``; False (and nothing written) when it already exists.

        With ``skip_empty``, no rows make no version. The written files' footers tell, so ``rows`` is computed once.
        """
        if self.has_version(version):
            return False
        self.create()
        staging = f"{self.path}/_staging/{version}-{uuid.uuid4().hex}"
        rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(staging)
        empty = skip_empty and not self.fs.has_parquet_rows(staging)
        if not empty and self.fs.rename(staging, self.version_path(version)):
            return True
        # No rows, or another attempt of the same batch committed first: drop our own staging copy.
        self.fs.delete(staging)
        return False

    def commit_versions(self, rows: DataFrame) -> list[int]:
        """Commit rows that carry a ``version`` column, one version per value, in one write job.

        Versions already committed are left untouched (their rows are not
        written again). A small version gets one file, so that later reads open
        few; a large one is split. Returns the versions committed.
        """
        self.create()
        have = set(self.versions())
        fresh = rows.where(~F.col("version").isin(list(have))) if have else rows
        staging = f"{self.path}/_staging/many-{uuid.uuid4().hex}"
        cols = [f.name for f in self.schema.fields]
        fresh.select(*cols, "version").hint("rebalance", "version").write.partitionBy("version").mode("errorifexists").parquet(staging)
        done = []
        for name in sorted(self.fs.list_names(staging), key=lambda n: int(n.split("=")[1]) if "=" in n else 0):
            m = _VERSION_DIR.match(name)
            if m and self.fs.rename(f"{staging}/{name}", self.version_path(int(m.group(1)))):
                done.append(int(m.group(1)))
        self.fs.delete(staging)
        return done

    # -- reads -----------------------------------------------------------------

    def read(self, upto: int | None = None) -> DataFrame:
        """All committed rows with their ``version`` (optionally only versions <= ``upto``)."""
        self.create()
        list_in_few_tasks(self.spark)
        df = self.spark.read.schema(with_version(self.schema)).parquet(self.path)
        return df if upto is None else df.where(F.col("version") <= F.lit(upto))

    def read_stream(self, after: int | None = None) -> DataFrame:
        """A stream of existing and future rows, optionally only versions after ``after``.

        The bound is exclusive, so a standby that copied up to version ``v``
        starts with ``v + 1`` and never re-reads copied rows.
        """
        self.create()
        list_in_few_tasks(self.spark)
        df = self.spark.readStream.schema(with_version(self.schema)).parquet(self.path)
        return df if after is None else df.where(F.col("version") > F.lit(after))

    def read_versions(self, versions: list[int]) -> DataFrame:
        """The rows of the given versions with their ``version``; only those folders are listed."""
        schema = with_version(self.schema)
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [self.version_path(v) for v in versions]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def stream_versions(self, after: int | None = None) -> DataFrame:
        """Like ``read_stream``, but the versions only: one ``version`` for each new file, whose rows aren't read.

        A batch that needs its rows more than once gets them by ``read_versions``,
        where each use reads its own columns. The rows of a streamed batch are
        read anew with all columns each time.
        """
        self.create()
        list_in_few_tasks(self.spark)
        schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, version BIGINT"
        df = self.spark.readStream.format("binaryFile").schema(schema).load(self.path).select("version")
        return df if after is None else df.where(F.col("version") > F.lit(after))

    def newest_with_rows(self, versions: list[int]) -> int | None:
        """The highest of the given versions that has any row, by its files' footers."""
        return next((v for v in sorted(versions, reverse=True) if self.fs.has_parquet_rows(self.version_path(v))), None)
