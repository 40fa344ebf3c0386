"""Token-id files: canonical length-limited Huffman codes with checkpoints for table-driven decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.textarrays import slices
from ledgerline.llm.tokens import file_encoder
from ledgerline.llm.work import saved, shuffle_partitions, tidy

LONGEST_CODE = 20
STEP = 256
"""Ids between two checkpoints."""
BLOCK_IDS = 1 << 15
"""Most ids in a block, unless one document alone has more."""

RAW_SCHEMA = "part int, first long, doc_ids array<long>, counts array<int>, ids binary"
FILE_SCHEMA = "start long, doc_ids array<long>, counts array<int>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits per id of an optimal prefix code with no code over ``longest`` bits (0: id doesn't occur).

    Package-merge: ``longest`` times, neighbours in the sorted list of weights
    are packed in pairs and merged with the single ids again.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} different ids don't fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    levels, packed = [], np.zeros(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([single, packed])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(single))
        both = both[rank]
        packed = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; the lengths alone restore them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    steps = np.uint64(1) << (LONGEST_CODE - lengths[order].astype(np.uint64))
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - lengths[order].astype(np.uint64))
    return codes


def pack_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' codes end to end, and the bit offset of every ``STEP``-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    total = int(ends[-1]) if len(ends) else 0
    words = np.zeros(total // 32 + 3, np.uint64)
    wide = codes[ids] << (64 - (begins & 31) - size).astype(np.uint64)
    word = begins >> 5
    first = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1]) if len(ids) else np.zeros(0, np.int64)
    if len(ids):
        words[word[first]] += np.add.reduceat(wide >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), begins[::STEP].astype("<u4").tobytes()


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every possible next ``LONGEST_CODE`` bits: the id and the bits it takes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LONGEST_CODE - lengths[order].astype(np.int64))
    ids = np.zeros(1 << LONGEST_CODE, np.uint32)
    sizes = np.ones(1 << LONGEST_CODE, np.uint8)
    filled = np.repeat(order, spans)
    ids[: len(filled)], sizes[: len(filled)] = filled, lengths[filled]
    return ids, sizes


def unpack_bits(bits: bytes, checkpoints: bytes, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Decode all runs between checkpoints side by side, one id of each at a time."""
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
    out = np.zeros((len(at), STEP), np.uint32)
    last = 32 * (len(words) - 2)
    for k in range(STEP):
        word = at >> 5
        pair = (words[word] << np.uint64(32)) | words[word + 1]
        seen = (pair << (at & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST_CODE)
        out[:, k] = table[0][seen]
        at = np.minimum(at + table[1][seen], last)
    return out.reshape(-1)[:n]


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents and gather their ids in blocks of whole documents."""
    encoder, part, first = file_encoder(tokenizer), TaskContext.get().partitionId(), 0
    for batch in batches:
        ids_column = batch["id"]
        for begin, end, ids, starts in encoder.encode_column(batch["text"]):
            counts = np.diff(starts) + 1
            ids = np.insert(ids, starts[1:], end_id)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            for low, high in slices(bounds, BLOCK_IDS):
                held = ids[bounds[low] : bounds[high]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([first + bounds[low]]),
                        pa.array([ids_column.slice(begin + low, high - low).to_pylist()], pa.list_(pa.int64())),
                        pa.array([counts[low:high].tolist()], pa.list_(pa.int32())),
                        pa.array([held.astype("<u4" if held.max() > 65535 else "<u2").tobytes()], pa.binary()),
                    ],
                    ["part", "first", "doc_ids", "counts", "ids"],
                )
            first += len(ids)


def _raw_ids(ids: pa.Scalar, n: int) -> np.ndarray:
    held = ids.as_buffer()
    return np.frombuffer(held, "<u4" if held.size == 4 * n else "<u2")


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> None:
    """Write every text's token ids to files below ``path``, in ascending order of id.

    ``tokenizer`` is a file of the ``tokenizers`` library; ``end_id`` follows
    each document. ``path/codes`` holds the bits per id of the Huffman code
    built from the counts of all ids. ``path/blocks`` holds independent blocks:
    place of the first id in the whole stream, documents with their counts,
    code bits, and a bit offset for every 256th id. Null texts count as empty
    and give the end id alone; a null id sorts first. Rows with equal ids are
    each written.
    """
    spark = docs.sparkSession
    ordered = (
        docs.select(docs[id].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
        .repartitionByRange(shuffle_partitions(spark), "id")
        .sortWithinPartitions("id")
    )
    raw = saved(ordered.mapInArrow(tidy(lambda x: _blocks(x, tokenizer, end_id)), RAW_SCHEMA), "ids", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            for counts, ids in zip(batch["counts"], batch["ids"]):
                own = np.bincount(_raw_ids(ids, sum(counts.as_py())), minlength=len(found))
                own[: len(found)] += found
                found = own
        yield pa.record_batch({"token": pa.array(np.flatnonzero(found)), "n": pa.array(found[found > 0])})

    totals = raw.select("counts", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    held = totals.toArrow()
    counts = np.zeros(max(held["token"].to_pylist(), default=0) + 1, np.int64)
    counts[held["token"].to_numpy()] = held["n"].to_numpy()
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")

    parts = raw.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    sizes = dict(parts.collect())
    before = {p: sum(n for q, n in sizes.items() if q < p) for p in sizes}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids = _raw_ids(row["ids"][0], sum(row["counts"][0].as_py()))
                bits, checkpoints = pack_bits(ids, lengths, codes)
                start = before[row["part"][0].as_py()] + row["first"][0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start]), row["doc_ids"], row["counts"], pa.array([checkpoints], pa.binary()), pa.array([bits], pa.binary())],
                    ["start", "doc_ids", "counts", "checkpoints", "bits"],
                )

    raw.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: one row per document with doc_id, start, ids (little-endian 32-bit).

    ``start`` counts the ids of all documents before it.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()["lengths"], np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for start, docs, counts, checkpoints, bits in zip(*batch.columns):
                counts = np.array(counts.as_py(), np.int64)
                ids = unpack_bits(bits.as_buffer(), checkpoints.as_buffer(), int(counts.sum()), table)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                offsets = pa.py_buffer((4 * bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.values,
                        pa.array(start.as_py() + bounds[:-1]),
                        pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return spark.read.schema(FILE_SCHEMA).parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, ids binary")
