"""Near duplicates: ProbMinHash signatures of weighted word shingles, banding, exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.textarrays import Fingerprints, mixed, slices, utf8_bytes, word_starts
from ledgerline.llm.work import saved, shuffle_partitions, tidy, without

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
"""At similarity 0.8 a pair without repetition shares no band with probability 0.0002."""
BLOCK = 1000
"""Texts compared with each other at once; larger groups are compared block by block."""
SLICE_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
TOP = np.uint64(0xFFFFFFFFFFFF0000)


def shingles(texts: pa.Array, words: int = WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows: their distinct shingles (sorted hashes, row by row), counts, and row bounds.

    A shingle is ``words`` neighbouring words separated by white space; a
    shorter text is one shingle. Texts without words have none.
    """
    data, starts = utf8_bytes(texts)
    for first, last in slices(starts, SLICE_BYTES, 1 << 16):
        rows = last - first
        begin, end = starts[first], starts[last]
        piece, bounds = data[begin:end], starts[first : last + 1] - begin
        begins, ends = word_starts(piece, bounds)
        hashes = mixed(Fingerprints(piece).of(begins, ends))
        row = np.searchsorted(bounds, begins, "right") - 1
        per_row = np.bincount(row, minlength=rows)
        left = np.repeat(np.cumsum(per_row), per_row) - np.arange(len(row))
        total = np.zeros(len(hashes), np.uint64)
        factor = np.ones(1, np.uint64)
        for k in range(min(words, len(hashes))):
            reach = np.where(left > k, np.roll(hashes, -k), 0) if k else hashes
            total += reach * factor
            factor = factor * GOLDEN
        starts_one = (left >= words) | (left == per_row[row])
        key = (mixed(total[starts_one]) & TOP) >> np.uint64(16) | row[starts_one].astype(np.uint64) << np.uint64(48)
        key.sort()
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(key)))
        key = key[at]
        found = np.searchsorted(key, np.arange(rows + 1).astype(np.uint64) << np.uint64(48))
        yield key & np.uint64((1 << 48) - 1), counts, found


def prob_min_hash(items: np.ndarray, weights: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """For each row of weighted items, the item that comes first in each register.

    Every item arrives at exponential intervals with its weight as rate, each
    time at a random register, by a random stream that its hash seeds. Two rows
    agree in a register with the probability Jaccard similarity of their
    weights. Arrivals end as soon as none can still be first: past a time by
    which all registers have been reached. Rows without items give zeros.
    """
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(bounds))
    total = np.bincount(row, weights, rows)
    limit = registers * (math.log(registers) + 2) / np.maximum(total, 1)
    signature = np.zeros((rows, registers), np.uint64)
    todo = total > 0
    while todo.any():
        own = np.flatnonzero(todo[row])
        item, rate, of = items[own], weights[own].astype(np.float64), row[own]
        stream, time = mixed(item + GOLDEN), np.zeros(len(own))
        first = np.full(rows * registers, np.inf)
        winner = np.zeros(rows * registers, np.uint64)
        while len(item):
            stream = mixed(stream + GOLDEN)
            uniform = ((stream >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52
            time = time - np.log(uniform) / rate
            live = time <= limit[of]
            item, rate, of, stream, time = item[live], rate[live], of[live], stream[live], time[live]
            slot = of * registers + (mixed(stream ^ GOLDEN) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, slot, time)
            best = time == first[slot]
            winner[slot[best]] = item[best]
        reached = np.isfinite(first).reshape(rows, registers).all(axis=1) & todo
        signature[reached] = winner.reshape(rows, registers)[reached]
        todo &= ~reached
        limit[todo] *= 2
    return signature


def repetition_weights(counts: np.ndarray) -> np.ndarray:
    """A shingle's weight: 1 if it occurs once, and less than 1.25 however often it occurs.

    Links are verified on sets, so a passage that one of two copies repeats
    very often must not outweigh all that they share.
    """
    return 1.25 - 0.25 / counts


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's profile (a hash of its set of shingles) and its band hashes."""
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    for batch in batches:
        done = 0
        for items, counts, bounds in shingles(batch["text"]):
            rows = len(bounds) - 1
            filled = np.diff(bounds) > 0
            sums = np.concatenate([[0], np.cumsum(mixed(items + GOLDEN))]).astype(np.uint64)
            profile = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
            bands = (prob_min_hash(items, repetition_weights(counts), bounds, BANDS * ROWS) * factors).reshape(rows, BANDS, ROWS).sum(axis=2)
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64) * GOLDEN)
            offsets = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(done, rows),
                    batch["text_sha256"].slice(done, rows),
                    pa.array(profile.view(np.int64), mask=~filled),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[filled].reshape(-1).view(np.int64))),
                ],
                ["id", "text_sha256", "profile", "bands"],
            )
            done += rows


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for items, _, bounds in shingles(batch["text"]):
            rows = len(bounds) - 1
            offsets = pa.py_buffer((8 * bounds).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["profile"].slice(done, rows),
                    batch["groups"].slice(done, rows),
                    pa.Array.from_buffers(pa.binary(), rows, [None, offsets, pa.py_buffer(items)]),
                ],
                ["profile", "groups", "items"],
            )
            done += rows


def similar_classes(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first set of its class; sets are linked if their Jaccard similarity is high enough.

    One pass per set counts what it shares with all sets that its class
    doesn't hold yet.
    """
    n = len(sets)
    size = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(size)])
    member = np.arange(n)
    shared = np.zeros(len(values), np.int64)
    for i in range(n - 1):
        apart = member[i + 1 :] != member[i]
        near = np.minimum(size[i + 1 :], size[i]) >= similarity * np.maximum(size[i + 1 :], size[i])
        if not (apart & near).any():
            continue
        own = codes[bounds[i] : bounds[i + 1]]
        shared[own] = 1
        common = np.add.reduceat(shared[codes[bounds[i + 1] :]], bounds[i + 1 : -1] - bounds[i + 1])
        shared[own] = 0
        linked = common >= similarity * (size[i] + size[i + 1 :] - common) - 1e-9
        for old in np.unique(member[i + 1 :][linked & apart]):
            low, high = sorted((member[i], old))
            member[member == high] = low
    return member


def comparison_groups(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The groups in which each set of shingles is compared: columns profile, groups (of id, blocks).

    ``shared(profile, band, n)`` lists the bands that n profiles have in
    common, and ``components`` what they connect. Every two profiles that share
    a band meet. A component meets as a whole, or band by band if that sends
    fewer sets over the network, as in a long chain of texts that each
    resemble only the next. A group over ``BLOCK`` is split into blocks.
    """
    placed = shared.join(components, shared["profile"] == components["node"]).drop("node")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    whole = components.groupBy("component").agg(F.count("*").alias("size"))
    apart = placed.groupBy("component").agg(F.sum(blocks("n")).alias("sent"))
    by_band = F.col("sent") < F.col("size") * blocks("size")
    chosen = whole.join(apart, "component").select("component", blocks("size").alias("all_blocks"), by_band.alias("by_band"))
    group = F.when(F.col("by_band"), F.struct(F.col("band").alias("id"), blocks("n").alias("blocks"))).otherwise(
        F.struct(F.col("component").alias("id"), F.col("all_blocks").alias("blocks"))
    )
    return placed.join(chosen, "component").groupBy("profile").agg(F.collect_set(group).alias("groups"))


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Texts with the same set of shingles count as one from the start, so copies
    cost nothing further. Signatures are cut into bands; texts that share a
    band are candidates of each other. Candidates meet in groups that compare
    every two of their sets exactly, larger groups block by block, so that no
    link between candidates is lost and no list of pairs is written.
    Classes are the connected components of the verified links.

    Returns one row per input row: id, class_id (the smallest id of the class,
    which stays), class_size, kept, text_sha256. Null, empty and blank texts
    resemble nothing: each is a class of its own, with its own id. A null id
    stays only if the whole class has none. Repeated rows share their fate.
    """
    spark = docs.sparkSession
    whole = docs.select(
        docs[id].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text")
    ).withColumn("text_sha256", F.sha2("text", 256))
    signed = saved(
        whole.select("id", "text_sha256", "text").mapInArrow(
            tidy(_sign), "id long, text_sha256 string, profile long, bands array<long>"
        ),
        "signatures",
    )
    members = signed.select("profile", F.explode("bands").alias("band")).distinct()
    leaders = members.groupBy("band").agg(F.min("profile").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = saved(members.join(leaders, "band").select("profile", "band", "leader", "n"), "bands")
    components = connected_components(shared.where("profile != leader").select(F.col("profile").alias("a"), F.col("leader").alias("b")))
    examples = signed.where("profile is not null").groupBy("profile").agg(F.min(F.struct("id", "text_sha256")).alias("e"))
    wanted = saved(comparison_groups(shared, components).join(examples, "profile").select("e.*", "profile", "groups"), "wanted")
    texts = whole.drop("text_sha256").join(wanted, whole["id"].eqNullSafe(wanted["id"])).where(
        F.sha2("text", 256) == F.col("text_sha256")
    )
    sets = saved(
        texts.select("profile", "groups", "text").mapInArrow(
            tidy(_shingle_sets), "profile long, groups array<struct<id: long, blocks: long>>, items binary"
        ),
        "shingles",
    )
    block = F.pmod(F.xxhash64("profile"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = (
        sets.select("profile", "items", F.inline("groups").alias("group", "blocks"))
        .withColumn("block", block)
        .withColumn("other", other)
        .select("profile", "items", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    task = F.pmod(F.xxhash64("group", "low", "high"), F.lit(4 * shuffle_partitions(spark)))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("low", "ascending"), ("high", "ascending"), ("profile", "ascending")])
        keys = np.stack([table[x].to_numpy() for x in ("group", "low", "high")])
        cuts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
        profiles, items = table["profile"].to_numpy(), table["items"].combine_chunks()
        first = profiles.copy()
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if end - begin > 1:
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in items.slice(begin, end - begin)]
                first[begin:end] = profiles[begin:end][similar_classes(sets, similarity)]
        differ = first != profiles
        return pa.table({"a": profiles[differ], "b": first[differ]})

    links = met.withColumn("task", task).groupBy("task").applyInArrow(link, "a long, b long")
    classes = connected_components(links)
    rows = signed.join(classes, signed["profile"] == classes["node"], "left").select(
        "id", "text_sha256", F.coalesce("component", "profile").alias("class")
    )
    best = rows.where("class is not null").groupBy("class").agg(F.min("id").alias("best"), F.count("*").alias("n"))
    return rows.join(best, "class", "left").select(
        F.col("id").alias(id),
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("best")).alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (F.col("class").isNull() | F.col("id").eqNullSafe(F.col("best"))).alias("kept"),
        "text_sha256",
    )


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The table with one text of each class of near duplicates, all columns unchanged."""
    dropped = near_copies(docs, id, text).where("not kept").select(F.col(id).alias("id"), "text_sha256")
    return without(docs, saved(dropped, "near-copies"), id, text)
