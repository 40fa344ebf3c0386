"""Passages that occur more than once in a corpus, by distributed prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textarrays import Fingerprints, flat_ranges, mixed, utf8_bytes
from ledgerline.llm.work import saved, shuffle_partitions, tidy

LENGTH = 200
BLOCK_BYTES = 4 << 20
SLICE = 1 << 20
GRAM = 12
PLACE = np.uint64((1 << 21) - 1)
SPAN_SALT = np.uint64(0xD6E8FEB86659FD93)
UNIQUE, OPEN, SHARED, WHOLE = range(4)
"""What the first round finds of a segment: its anchor's prefix occurs once; the prefix repeats, the segment
doesn't; the segment repeats, but other texts go on differently; it is the same wherever the prefix occurs."""
KEYS_SCHEMA = "block long, range int, ranks binary, seconds binary, counts binary"


def _pack_blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Gather rows in compressed blocks of about ``BLOCK_BYTES`` of text."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for rows in held:
                out.write_batch(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"]
        )

    for batch in batches:
        _, starts = utf8_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES - size, "right")) - 1)
            held.append(batch.slice(first, last - first))
            size += int(starts[last] - starts[first])
            first = last
            if size >= BLOCK_BYTES or first < batch.num_rows:
                yield packed()
                held, size, number = [], 0, number + 1
    if held:
        yield packed()


class _Positions:
    """The byte positions of a block of texts, and what is known of the strings that start there.

    Equal strings of ``length`` bytes agree in the place of their smallest
    ``GRAM``-byte hash, their anchor. Neighbouring positions with one anchor
    form a segment. The first round ranks only anchors, by their prefix of half
    the length, paired with the rank of the whole segment; a string whose anchor
    has a prefix that occurs nowhere else is unique. The second round ranks, by
    the pair of both halves' ranks, the positions that are left. Segments that
    are the same everywhere need no second round. Ranks are fingerprints, so
    they are the same in all blocks.
    """

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self.data, self.starts = utf8_bytes(texts)
        self.length, self.half = length, length // 2
        change = np.zeros(len(self.data) + 1, np.int32)
        begins, ends = self.starts[:-1], np.maximum(self.starts[:-1], self.starts[1:] - length + 1)
        np.add.at(change, begins, 1)
        np.add.at(change, ends, -1)
        self._whole = np.cumsum(change[:-1]) > 0

    def _slices(self) -> Iterator[tuple[int, Fingerprints, np.ndarray, np.ndarray, np.ndarray]]:
        """Offset, fingerprints, and the segments' first and last positions and anchors, from the offset."""
        reach = self.length - self.half + 1
        for offset in range(0, len(self.data) - self.length + 1, SLICE):
            n = min(SLICE, len(self.data) - self.length + 1 - offset)
            prints = Fingerprints(self.data[offset : offset + n + self.length - 1])
            least = mixed(prints.windows(GRAM)[: n + reach - 1])
            least &= ~PLACE
            least |= np.arange(len(least), dtype=np.uint64)
            width = 1
            while 2 * width <= reach:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:n], least[reach - width : reach - width + n])
            anchor = (least & PLACE).astype(np.int64)
            whole = self._whole[offset : offset + n]
            new = whole.copy()
            new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
            first = np.flatnonzero(new)
            stop = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
            yield offset, prints, first, stop, anchor[first]

    def first_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank pair of every segment: its anchor's prefix, and the segment as a whole."""
        prefix, span = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for _, prints, first, last, anchor in self._slices():
            prefix.append(mixed(prints.of(anchor, anchor + self.half)))
            ends = last + self.length
            span.append(mixed(prints.of(first, ends) + (ends - first).astype(np.uint64) * SPAN_SALT))
        return np.concatenate(prefix), np.concatenate(span)

    def second_keys(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Positions that go on to the second round, their ranks, and the segments that are known to repeat."""
        places, ranks, wholes, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [], 0
        for offset, prints, first, last, _ in self._slices():
            state = states[done : done + len(first)]
            done += len(first)
            wholes.append((first[state >= SHARED] + offset, last[state >= SHARED] + offset))
            left = (state == OPEN) | (state == SHARED)
            at = flat_ranges(first[left], last[left] - first[left] + 1)
            middle = at + self.half
            both = mixed(prints.of(at, middle)) * SPAN_SALT + prints.of(middle, at + self.length)
            places.append(at + offset)
            ranks.append(mixed(both))
        return np.concatenate(places), np.concatenate(ranks), wholes

    def covered(self, states: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a string that also starts elsewhere."""
        places, _, wholes = self.second_keys(states)
        change = np.zeros(len(self.data) + 1, np.int32)
        for begin, last in wholes:
            np.add.at(change, begin, 1)
            np.add.at(change, last + self.length, -1)
        np.add.at(change, places[repeats], 1)
        np.add.at(change, places[repeats] + self.length, -1)
        return np.cumsum(change[:-1]) > 0


def _distinct(ranks: np.ndarray, seconds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys, which of them in this order are new, and each key's place among the distinct ones."""
    order = np.argsort(ranks) if seconds is None else np.lexsort((seconds, ranks))
    new = np.ones(len(ranks), bool)
    in_order = ranks[order]
    new[1:] = in_order[1:] != in_order[:-1]
    if seconds is not None:
        in_order = seconds[order]
        new[1:] |= in_order[1:] != in_order[:-1]
    place = np.empty(len(ranks), np.int64)
    place[order] = np.cumsum(new) - 1
    return order, new, place


def _sent(block: int, ranks: np.ndarray, seconds: np.ndarray | None, ranges: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct keys in order, cut by ranges of the rank; counts only tell one from more."""
    order, new, _ = _distinct(ranks, seconds)
    at = np.flatnonzero(new)
    counts = np.minimum(np.diff(np.append(at, len(ranks))), 2).astype(np.uint8)
    first = ranks[order[at]]
    second = None if seconds is None else seconds[order[at]]
    bounds = (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(first, bounds), [len(first)]])
    filled = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[r], cuts[r + 1]) for r in filled]
    if parts:
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(filled), block)),
                pa.array(filled.astype(np.int32)),
                pa.array([first[x].tobytes() for x in parts], pa.binary()),
                pa.array([None if second is None else second[x].tobytes() for x in parts], pa.binary()),
                pa.array([np.packbits(counts[x] > 1).tobytes() for x in parts], pa.binary()),
            ],
            ["block", "range", "ranks", "seconds", "counts"],
        )


def _received(ranks: np.ndarray, seconds: np.ndarray | None, answers: list[dict] | None) -> np.ndarray:
    """What the ranges found of each of a block's keys."""
    if not len(ranks):
        return np.zeros(0, np.uint8)
    found = b"".join(x["states"] for x in sorted(answers, key=lambda x: x["range"]))
    return np.frombuffer(found, np.uint8)[_distinct(ranks, seconds)[2]]


def _ranked(table: pa.Table) -> pa.Table:
    """Sort all keys of one range and tell every block how often each of its keys occurs.

    The state of a single rank is SHARED if it repeats, else UNIQUE; rank pairs use all states.
    """
    read = lambda name: [np.frombuffer(x.as_buffer(), np.uint64) for x in table[name].combine_chunks()]
    ranks = read("ranks")
    sizes = [len(x) for x in ranks]
    paired = table["seconds"].null_count == 0
    ranks = np.concatenate(ranks)
    seconds = np.concatenate(read("seconds")) if paired else None
    more = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(table["counts"].combine_chunks(), sizes)]
    times = np.concatenate(more).astype(np.int64) + 1
    _, _, place = _distinct(ranks, seconds)
    repeats = np.bincount(place, times)[place] > 1
    states = np.where(repeats, SHARED, UNIQUE).astype(np.uint8)
    if paired:
        _, _, prefix = _distinct(ranks, None)
        seen = np.bincount(prefix, times)[prefix] > 1
        low, high = np.full(prefix.max() + 1, len(place)), np.zeros(prefix.max() + 1, np.int64)
        np.minimum.at(low, prefix, place)
        np.maximum.at(high, prefix, place)
        states[seen & ~repeats] = OPEN
        states[repeats & (low == high)[prefix]] = WHOLE
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    answers = [states[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"block": table["block"], "range": table["range"], "states": pa.array(answers, pa.binary())})


def _answers(keys: DataFrame, name: str) -> DataFrame:
    """Per block the marks of all its ranks, in one list."""
    found = keys.groupBy("range").applyInArrow(_ranked, "block long, range int, states binary")
    return saved(found.groupBy("block").agg(F.collect_list(F.struct("range", "states")).alias(name)), name)


def _rows(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _with_passages(docs: DataFrame, text: str, length: int, finish, schema) -> DataFrame:
    """``finish(rows, positions, covered)`` for every block of rows, once its repeated bytes are known."""
    spark = docs.sparkSession
    column, ranges = docs.columns.index(text), shuffle_partitions(spark)
    blocks = saved(
        docs.mapInArrow(tidy(lambda x: _pack_blocks(x, column)), "block long, rows binary"), "blocks",
        **{"compression": "none", "parquet.block.size": str(8 << 20), "parquet.block.size.row.check.min": "1", "parquet.page.size.row.check.min": "1"},
    )

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(*batch.columns):
                yield from _sent(block.as_py(), *_Positions(_rows(packed).column(column), length).first_keys(), ranges)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, answers in zip(*batch.columns):
                positions = _Positions(_rows(packed).column(column), length)
                states = _received(*positions.first_keys(), answers.as_py())
                yield from _sent(block.as_py(), positions.second_keys(states)[1], None, ranges)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, packed, one, two in zip(*batch.columns):
                rows = _rows(packed)
                positions = _Positions(rows.column(column), length)
                states = _received(*positions.first_keys(), one.as_py())
                repeats = _received(positions.second_keys(states)[1], None, two.as_py()) == SHARED
                yield from finish(rows, positions, positions.covered(states, repeats)).to_batches()

    one = _answers(blocks.mapInArrow(tidy(first), KEYS_SCHEMA), "one")
    two = _answers(blocks.join(one, "block").mapInArrow(tidy(second), KEYS_SCHEMA), "two")
    return blocks.join(one.join(two, "block", "left"), "block", "left").mapInArrow(tidy(last), schema)


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove from each text the bytes of every ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes; strings never cross texts, may overlap, and are
    judged on the input. All occurrences go, also those within one text.

    Rows travel in compressed blocks. In each of two rounds, every block sends
    the sorted distinct ranks of its open positions to the range that sorts
    them, and gets back one byte for each: unique positions leave, the rest goes
    on with twice the offset. A passage that very many texts share costs one
    rank for each block.

    Returns one row per input row: id, n_bytes, spans (start and length of the
    maximal removed runs), kept (the remaining bytes). Null texts count as
    empty; texts shorter than ``length`` are left whole.
    """

    def finish(rows: pa.Table, positions: _Positions, covered: np.ndarray) -> pa.Table:
        starts = positions.starts
        edge = np.zeros(len(covered) + 1, bool)
        edge[starts] = True
        before = np.concatenate([[False], covered])
        after = np.append(covered, False)
        begins = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        first = np.searchsorted(begins, starts)
        doc = np.searchsorted(starts, begins, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begins - starts[doc]), pa.array(ends - begins)], ["start", "length"])
        kept = np.concatenate([[0], np.cumsum(~covered)])[starts]
        return pa.table(
            {
                "id": rows.column(0),
                "n_bytes": pa.array(np.diff(starts)),
                "spans": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans),
                "kept": pa.Array.from_buffers(
                    pa.binary(), len(starts) - 1,
                    [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(positions.data[~covered].tobytes())],
                ),
            }
        )

    rows = docs.select(docs[id].cast("long").alias("id"), docs[text].alias("text"))
    schema = "id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
    return _with_passages(rows, "text", length, finish, schema).withColumnRenamed("id", id)


def cut_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """The table with repeated passages cut from its texts, all other columns and all rows unchanged.

    Where a cut leaves part of a character, that part goes too. Null texts stay null.
    """
    column = docs.columns.index(text)

    def finish(rows: pa.Table, positions: _Positions, covered: np.ndarray) -> pa.Table:
        data, starts = positions.data, positions.starts
        texts = rows.column(column).to_pylist()
        touched = np.flatnonzero(np.add.reduceat(np.append(covered, False), np.minimum(starts[:-1], len(covered))))
        for row in touched:
            begin, end = starts[row], starts[row + 1]
            if end > begin:
                texts[row] = data[begin:end][~covered[begin:end]].tobytes().decode("utf-8", "ignore")
        return rows.set_column(column, rows.schema.field(column), pa.array(texts, rows.schema.field(column).type))

    return _with_passages(docs, text, length, finish, docs.schema)
