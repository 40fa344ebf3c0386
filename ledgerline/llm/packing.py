"""Packing texts into training sequences along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textarrays import Fingerprints, mixed, slices, utf8_bytes, word_starts
from ledgerline.llm.tokens import file_encoder
from ledgerline.llm.work import saved, shuffle_partitions, tidy

AXES = 4
BITS = 8
SLICE_BYTES = 2 << 20
PIECE_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid point (rows of ``points``) along the Hilbert curve of its dimensions."""
    x = points.T.astype(np.int64).copy()
    axes = len(x)
    high = 1 << (bits - 1)
    q = high
    while q > 1:
        low = q - 1
        for i in range(axes):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = high
    while q > 1:
        flips ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_places(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text's hashed bag of words, projected to a few dimensions.

    A word adds +1 or -1 on each axis by the bits of its hash, which is a
    random projection of the hashed word counts. Texts without words lie at
    the centre.
    """
    data, starts = utf8_bytes(texts)
    points = np.zeros((len(starts) - 1, AXES))
    for first, last in slices(starts, SLICE_BYTES):
        for at in range(int(starts[first]), int(starts[last]), 8 * SLICE_BYTES):
            stop = min(int(starts[last]), at + 8 * SLICE_BYTES)
            piece = data[at:stop]
            begins, ends = word_starts(piece, np.clip(starts[first : last + 1], at, stop) - at)
            words = mixed(Fingerprints(piece).of(begins, ends))
            row = np.searchsorted(starts[first : last + 1], begins + at, "right") - 1
            for axis in range(AXES):
                sign = ((words >> np.uint64(8 * axis)) & np.uint64(1)).astype(np.float64) * 2 - 1
                points[first:last, axis] += np.bincount(row, sign, last - first)
        counted = np.maximum(np.abs(points[first:last]).max(axis=1, keepdims=True), 1)
        points[first:last] /= counted
    side = 1 << BITS
    return hilbert_key(np.clip((points + 1) / 2 * side, 0, side - 1), BITS)


class _Packer:
    """Cuts a stream of documents into full sequences; what is left ends in sequences of 2^k tokens."""

    def __init__(self, length: int, first_sequence: int):
        self._length, self._sequence = length, first_sequence
        self._ids = np.zeros(0, np.uint32)
        self._docs = [np.zeros(0, np.int64) for _ in range(4)]

    def add(self, docs: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        new = (docs, np.zeros_like(counts), counts, counts)
        self._docs = [np.concatenate(x) for x in zip(self._docs, new)]
        self._ids = np.concatenate([self._ids, ids])
        return self._cut(np.full(len(self._ids) // self._length, self._length))

    def end(self) -> pa.RecordBatch:
        rest = len(self._ids)
        return self._cut(np.array([1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1], np.int64))

    def _cut(self, lengths: np.ndarray) -> pa.RecordBatch:
        """Emit the given sequences from the front of the stream and keep the rest."""
        docs, done, counts, tokens = self._docs
        doc_bounds = np.concatenate([[0], np.cumsum(counts)])
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        full = int(bounds[-1])
        edges = np.union1d(doc_bounds[doc_bounds <= full], bounds)
        begins, size = edges[:-1], np.diff(edges)
        doc = np.searchsorted(doc_bounds, begins, "right") - 1
        sequence = np.searchsorted(bounds, begins, "right") - 1
        pieces = pa.RecordBatch.from_arrays(
            [
                pa.array(docs[doc]),
                pa.array(done[doc] + begins - doc_bounds[doc]),
                pa.array(size),
                pa.Array.from_buffers(
                    pa.binary(), len(size),
                    [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(self._ids[:full].astype("<u4"))],
                ),
                pa.array(tokens[doc]),
                pa.array(self._sequence + sequence),
                pa.array(begins - bounds[sequence]),
            ],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self._sequence += len(lengths)
        left = int(np.searchsorted(doc_bounds, full, "right")) - 1
        taken = full - int(doc_bounds[left])
        self._ids = self._ids[full:].copy()
        self._docs = [x[left:].copy() for x in self._docs]
        if len(self._docs[0]):
            self._docs[1][0] += taken
            self._docs[2][0] -= taken
        return pieces


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens, similar texts next to each other.

    Documents are range-sorted by their place on a Hilbert curve and laid end
    to end, each followed by ``end_id``; sequences are cut wherever they are
    full. What a partition has left at its end goes into sequences whose
    lengths are powers of two, so no sequence needs padding.

    Returns one row per piece: id, start (the document's ids before the piece),
    length, ids (little-endian 32-bit), doc_tokens, sequence_id, offset (in the
    sequence). Null and empty texts give one piece with the end id. Repeated
    rows are each packed; equal places on the curve are ordered by id and hash,
    so copies spread over partitions. ``length`` must be a power of two.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text"], pa.array(curve_places(batch["text"]))], ["id", "text", "curve"]
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer)
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            known = batch["id"].is_valid().to_numpy(zero_copy_only=False)
            numbers = batch["id"].fill_null(0).to_numpy()
            if not known.all():
                numbers = np.where(known, numbers, NO_ID)
            for first, last, ids, starts in encoder.encode_column(batch["text"]):
                ids = np.insert(ids, starts[1:], end_id)
                yield packer.add(numbers[first:last], np.diff(starts) + 1, ids)
        yield packer.end()

    placed = docs.select(docs[id].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    # A range sort reads its input twice, first for the bounds; the places are computed once.
    placed = saved(placed.mapInArrow(tidy(place), "id long, text string, curve long"), "places")
    ordered = placed.repartitionByRange(shuffle_partitions(docs.sparkSession), "curve", F.xxhash64("id"))
    pieces = ordered.sortWithinPartitions("curve", F.xxhash64("id")).drop("curve").mapInArrow(tidy(pack), PIECE_SCHEMA)
    return pieces.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id), *[x for x in pieces.columns if x != "id"]
    )


NO_ID = -(2**63)
