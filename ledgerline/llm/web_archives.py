"""Web archives: legacy ARC files converted to WARC files, and reading both."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.work import saved

# Fields of a record's header line by the version that the file's first record declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = "url string, ip string, date string, mime string, place string, skipped long, block binary"
WARC_SCHEMA = (
    "record_id string, type string, url string, date string, refers_to_id string, payload_digest string, "
    "http_headers string, payload binary"
)
BATCH_BYTES = 4 << 20
EMPTY_LINE = re.compile(rb"\n\r?\n")


def _opened(content: pa.Scalar) -> memoryview:
    held = memoryview(content.as_buffer()).cast("B")
    return memoryview(gzip.decompress(held)) if bytes(held[:2]) == b"\x1f\x8b" else held


def _line(data: memoryview, at: int) -> tuple[bytes, int]:
    """The line that begins at ``at``, without its end, and where the next one begins."""
    size = 1 << 12
    while True:
        found = bytes(data[at : at + size]).find(b"\n")
        if found >= 0:
            return bytes(data[at : at + found]).rstrip(b"\r"), at + found + 1
        if at + size >= len(data):
            return bytes(data[at:]), len(data)
        size *= 4


def _header(line: bytes, fields: tuple[str, ...]) -> dict[str, str] | None:
    """The fields of a record's header line; None if the line isn't one."""
    spaces = 4 if line.startswith(b"filedesc:") and line.count(b" ") == 4 else len(fields) - 1
    values = line.decode("utf-8", "replace").rsplit(" ", spaces)
    if len(values) <= spaces or not (values[2].isdecimal() and values[-1].isdecimal()):
        return None
    return dict(zip(fields, values)) | {"length": values[-1]}


def _next_header(data: memoryview, at: int, end: int, fields: tuple[str, ...]) -> int:
    """Where the next header line begins between ``at`` and ``end``; ``end`` if there is none."""
    while at < end:
        begin = at
        line, at = _line(data, at)
        if _header(line, fields) is not None:
            return begin
    return end


def parse_arc(data: memoryview) -> Iterator[dict]:
    """Records of an ARC file of version 1 or 2, by their header lines and declared lengths.

    The file's own description record isn't returned. Broken places don't end
    the job: lines that should be headers and aren't are passed over, and the
    next record tells how many bytes that were (``skipped``). A record whose
    declared length reaches over the next header ends there. The last record
    of a broken file has the bytes that are there.
    """
    fields, at, skipped = ARC_FIELDS[b"1"], 0, 0
    while at < len(data):
        begin = at
        line, at = _line(data, at)
        if not line:
            continue
        header = _header(line, fields)
        if header is None:
            skipped += at - begin
            continue
        described = line.startswith(b"filedesc:")
        if described:
            fields = ARC_FIELDS.get(_line(data, at)[0][:1], fields)
        end = at + int(header["length"])
        after = end
        while after < len(data) and data[after] in b"\r\n":
            after += 1
        if end > len(data) or (after < len(data) and _header(_line(data, after)[0], fields) is None):
            end = _next_header(data, at, min(end, len(data)), fields)
        if not described:
            yield header | {"place": str(begin), "skipped": skipped, "block": bytes(data[at:end])}
            skipped = 0
        at = end


def payload_start(block: bytes) -> int:
    """Where the body begins in an HTTP response, after the first empty line; 0 if the block isn't one.

    Lines end in CR LF or, from some old servers, in LF alone.
    """
    if not block.startswith(b"HTTP/"):
        return 0
    found = EMPTY_LINE.search(block)
    return found.end() if found else len(block)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _batches(rows: Iterator[dict], schema: pa.Schema, size_of: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append({x: row.get(x) for x in schema.names})
        size += len(row.get(size_of) or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _files(spark: SparkSession, path: str, parse, ddl: str, size_of: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                named = lambda row: row | {"place": f"{name.as_py().rpartition('/')[2]}:{row['place']}"} if "place" in row else row
                yield from _batches(map(named, parse(_opened(content))), _schema(ddl), size_of)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files (plain or gzip) below ``path``: url, ip, date, mime, place in the file, block."""
    return _files(spark, path, parse_arc, ARC_SCHEMA, "block")


def _warc_head(version: dict[str, str | None], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in version.items() if value)
    return f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()


def _timestamp(date: str) -> str:
    """An ARC date (up to 14 digits) as WARC writes it; the epoch if it isn't one."""
    try:
        at = datetime.strptime(date.ljust(14, "0") if len(date) != 8 else f"{date}000000", "%Y%m%d%H%M%S")
    except ValueError:
        at = datetime.fromtimestamp(0, timezone.utc)
    return at.strftime("%Y-%m-%dT%H:%M:%SZ")


def _record_id(row: dict) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '{url} {date} {place}'.format(**row))}>"


def convert_to_warc(records: DataFrame, path: str, rank_header: str) -> None:
    """Write WARC files (gzip) below ``path`` for the records of ARC files.

    Record ids, timestamps, types and SHA-1 digests are made from what the ARC
    records hold, the same on every run. Of records with equal payloads the
    one with the largest number in the HTTP header ``rank_header`` becomes a
    response; the others become revisits that name it and hold its HTTP
    headers' block only. Records without that header rank lowest, then by id.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                body = payload_start(row["block"])
                rank = http_header(row["block"][:body].decode("latin-1"), rank_header)
                digest = payload_digest(row["block"][body:])
                rows.append({"record_id": _record_id(row), "digest": digest, "rank": int(rank) if rank and rank.lstrip("-").isdigit() else None})
            yield pa.RecordBatch.from_pylist(rows, _schema("record_id string, digest string, rank long"))

    found = saved(records.mapInArrow(identify, "record_id string, digest string, rank long"), "digests")
    first = found.groupBy("digest").agg(F.max(F.struct("rank", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = found.join(first, "digest").where("record_id != first.record_id")
    revisits = saved(revisits.select("record_id", F.col("first.record_id").alias("refers_to_id")), "revisits")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([_record_id(x) for x in batch.select(["url", "date", "place"]).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "record_id"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = b"software: ledgerline\r\nformat: WARC File Format 1.0\r\n"
        begun = False
        for batch in batches:
            out = []
            if not begun:
                names = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, batch['record_id'][0].as_py())}>",
                         "WARC-Date": _timestamp(""), "Content-Type": "application/warc-fields"}
                out.append(_warc_head(names, info) + info + b"\r\n\r")
                begun = True
            for row in batch.to_pylist():
                block = row["block"]
                body = payload_start(block)
                digest = payload_digest(block[body:])
                again = row["refers_to_id"] is not None
                kept = block[:body] if again else block
                names = {
                    "WARC-Type": "revisit" if again else "response",
                    "WARC-Record-ID": row["record_id"],
                    "WARC-Date": _timestamp(row["date"]),
                    "WARC-Target-URI": row["url"],
                    "WARC-IP-Address": row["ip"],
                    "WARC-Refers-To": row["refers_to_id"],
                    "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest" if again else None,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Block-Digest": f"sha1:{payload_digest(kept)}",
                    "Content-Type": "application/http; msgtype=response" if body else row["mime"],
                }
                out.append(_warc_head(names, kept) + kept + b"\r\n\r")
            yield pa.record_batch({"value": pa.array(out, pa.binary())})

    named = records.mapInArrow(name, f"{ARC_SCHEMA}, record_id string").join(revisits, "record_id", "left")
    lines = named.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    lines.write.options(**{"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}).text(path)


def http_header(headers: str, name: str) -> str | None:
    for line in headers.split("\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return None


def parse_warc(data: memoryview) -> Iterator[dict]:
    """Response, resource and revisit records of a WARC file, by their declared lengths."""
    at = 0
    while at < len(data):
        line, at = _line(data, at)
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while True:
            line, at = _line(data, at)
            if not line:
                break
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        length = int(fields.get("content-length", 0))
        block = bytes(data[at : at + length])
        at += length
        if fields.get("warc-type") in ("response", "resource", "revisit"):
            body = payload_start(block)
            revisit = fields["warc-type"] == "revisit"
            yield {
                "record_id": fields.get("warc-record-id"),
                "type": fields["warc-type"],
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to_id": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(block[body:]),
                "http_headers": block[:body].decode("latin-1"),
                "payload": None if revisit else block[body:],
            }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in all WARC files (plain or gzip) below ``path``.

    Digests of responses are computed from what was read. A revisit has no
    payload; its digest and HTTP headers describe the payload it stands for.
    """
    return _files(spark, path, parse_warc, WARC_SCHEMA, "payload")
