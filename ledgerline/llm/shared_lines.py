"""Lines that many documents share, found with two Bloom filters and confirmed exactly."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved, tidy

DIGEST = 16
"""Bytes of a line key's BLAKE2b digest; equal digests count as equal keys."""
HASHES, BITS_PER_LINE = 3, 16
"""Bits that a key sets in a filter, and bits that the filters have for each line."""
SLICE_BITS, MOST_SLICES = 1 << 22, 64
"""Bits that one task merges, and the most slices: a filter takes up to 32 MB of every worker.

Beyond 16 million lines the filters fill up and more lines are suspected. Each
costs one narrow row in the exact count, which has no bound, so results don't change.
"""
FLUSH = 1 << 20
SALTS = 32


def line_key(line: bytes) -> bytes:
    """What two lines must have in common to be the same: white space at both ends and ASCII case don't count."""
    return line.strip().lower()


def key_digests(text: bytes, least_length: int) -> bytes:
    """The digests of all lines of a text, end to end; zeros for a key of fewer code points than ``least_length``."""
    found = []
    for line in text.split(b"\n"):
        key = line_key(line)
        long_enough = len(key) >= least_length and (len(key) >= 4 * least_length or len(key.decode()) >= least_length)
        found.append(hashlib.blake2b(key, digest_size=DIGEST).digest() if long_enough else bytes(DIGEST))
    return b"".join(found)


def distinct_keys(digests: pa.Scalar) -> np.ndarray:
    """The different keys among a document's digests, as rows of two 64-bit numbers."""
    keys = np.unique(np.frombuffer(digests.as_buffer(), "V16")).view("<u8").reshape(-1, 2)
    return keys[keys.any(axis=1)]


def filter_bits(keys: np.ndarray, size: int) -> np.ndarray:
    """The bits that each key sets in a filter of ``size`` bits, one column per hash."""
    steps = np.arange(HASHES, dtype=np.uint64)
    return (keys[:, :1] + steps * (keys[:, 1:] | np.uint64(1))) % np.uint64(size)


def _sparse_filters(size: int):
    """Each task's own filters: per slice the bits set by one document and by several."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for digests in batch["digests"]:
                held.append(filter_bits(distinct_keys(digests), size).ravel())
                count += len(held[-1])
                if count >= FLUSH:
                    yield _by_slice(np.concatenate(held))
                    held, count = [], 0
        if held:
            yield _by_slice(np.concatenate(held))

    return build


def _by_slice(bits: np.ndarray) -> pa.RecordBatch:
    bits, times = np.unique(bits, return_counts=True)
    cuts = np.unique(bits // SLICE_BITS, return_index=True)[1]
    rows = []
    for begin, end in zip(cuts, np.append(cuts[1:], len(bits))):
        inside = (bits[begin:end] % SLICE_BITS).astype("<u4")
        rows.append((int(bits[begin] // SLICE_BITS), inside.tobytes(), inside[times[begin:end] > 1].tobytes()))
    names = ("slice", "once", "twice")
    kinds = (pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kinds[i]) for i in range(3)], names)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the filters of all tasks, slice after slice: a bit that two of them hold was seen twice."""
    current, once, twice = None, None, None

    def finished() -> pa.RecordBatch:
        return pa.record_batch({"slice": pa.array([current], pa.int32()), "bits": pa.array([np.packbits(twice, bitorder="little").tobytes()])})

    for batch in batches:
        for number, first, again in zip(*(batch[x] for x in ("slice", "once", "twice"))):
            if number.as_py() != current:
                if current is not None:
                    yield finished()
                current, once, twice = number.as_py(), np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
            bits = np.frombuffer(first.as_buffer(), "<u4")
            twice[bits[once[bits]]] = True
            twice[np.frombuffer(again.as_buffer(), "<u4")] = True
            once[bits] = True
    if current is not None:
        yield finished()


def seen_twice(lines: DataFrame, slices: int) -> np.ndarray:
    """The second filter: bits that the keys of at least two documents set."""
    parts = lines.select("digests").mapInArrow(tidy(_sparse_filters(slices * SLICE_BITS)), "slice int, once binary, twice binary")
    merged = parts.repartition(slices, "slice").sortWithinPartitions("slice").mapInArrow(_merged, "slice int, bits binary")
    bits = np.zeros((slices, SLICE_BITS // 8), np.uint8)
    for number, found in merged.toLocalIterator():
        bits[number] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def shared_lines(
    docs: DataFrame, least_documents: int = 10, least_length: int = 1, keep_first: bool = False, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document without the lines whose keys occur in at least ``least_documents`` documents.

    Lines end at ``\\n``. A first Bloom filter holds the keys that a document
    has, a second one those that came again in another. Only keys in the second
    filter leave their task: as narrow (key, document) rows, they are counted
    exactly. With ``keep_first``, the document with the smallest id keeps the
    first of its lines with a shared key.

    Returns one row per input row: id, n_lines, n_dropped, kept (the other
    lines, joined by ``\\n``). Null and empty texts have one empty line. Keys
    shorter than ``least_length`` code points always stay. Each row counts as
    a document, also if its id is null or repeated; a null id is never the
    smallest while there is another. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([key_digests(x.as_py(), least_length) for x in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], found], ["id", "digests"])

    lines = saved(rows.mapInArrow(tidy(digest), "id long, digests binary"), "line-digests")
    total = lines.agg(F.sum(F.octet_length("digests"))).first()[0] or 0
    slices = int(min(MOST_SLICES, 1 + total // DIGEST * BITS_PER_LINE // SLICE_BITS))
    second = spark.sparkContext.broadcast(seen_twice(lines, slices))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, digests in zip(batch["id"], batch["digests"]):
                keys = distinct_keys(digests)
                bits = filter_bits(keys, slices * SLICE_BITS)
                held = second.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
                keys = keys[held.all(axis=1)]
                if len(keys):
                    found = pa.array([x.tobytes() for x in keys], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(keys), pa.int64()), found], ["id", "key"])

    suspects = saved(lines.mapInArrow(tidy(suspect), "id long, key binary"), "suspected-lines")
    shared = suspects.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where(F.col("n") >= least_documents)
    salted = shared.select("key", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = suspects.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(salted, ["key", "salt"])
    keeps = F.lit(keep_first) & F.col("id").eqNullSafe(F.col("first"))
    by_document = found.groupBy("id").agg(
        F.collect_set("key").alias("shared"), F.collect_set(F.when(keeps, F.col("key"))).alias("keeps")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, dropped = [], [], []
            for text, shared, keeps in zip(*(batch[x] for x in ("text", "shared", "keeps"))):
                text, drop, spare = text.as_py(), set(shared.as_py() or ()), set(keeps.as_py() or ())
                stays = []
                split = text.split(b"\n") if drop else [text]
                digests = key_digests(text, least_length) if drop else b""
                for i, line in enumerate(split):
                    key = digests[i * DIGEST : (i + 1) * DIGEST]
                    if key not in drop or key in spare:
                        stays.append(line)
                        spare.discard(key)
                kept.append(b"\n".join(stays))
                counts.append(text.count(b"\n") + 1)
                dropped.append(len(split) - len(stays))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_lines", "n_dropped", "kept"],
            )

    joined = rows.join(by_document.withColumnRenamed("id", "__id"), F.col("id").eqNullSafe(F.col("__id")), "left")
    out = joined.select("id", "text", "shared", "keeps").mapInArrow(tidy(cut), "id long, n_lines long, n_dropped long, kept binary")
    return out.select(F.col("id").alias(id), "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept"))
