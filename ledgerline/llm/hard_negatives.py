"""Hard negatives for contrastive training, found with rotated one-bit codes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.work import saved, shuffle_partitions, tidy

LEVELS = 6
"""One-bit codes kept of each vector; each codes what the one before left over, about 0.6 of its length."""
PLANES = 8
"""Bits that an anchor's rotated components are rounded to."""
ROWS, ANCHORS = 50_000, 10_000
"""Rows and anchors that one group compares."""
MOST = float(1 << 55)
"""Squared length from which scores could leave 64 bits."""


@functools.lru_cache(64)
def rotation(dims: int, level: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([dims, level]).normal(size=(dims, dims)))[0]


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each vector, its alignment with each code vector, and the length left over after each.

    A code holds the signs of the rotated vector; its code vector is the unit
    vector with those signs. Subtracting the vector's share along it leaves a
    residual at right angles, which the next level codes.
    """
    n, dims = vectors.shape
    codes = np.zeros((n, LEVELS, -(-dims // 64)), np.uint64)
    aligned, left = np.zeros((n, LEVELS)), np.zeros((n, LEVELS))
    rest = vectors.astype(np.float64)
    for level in range(LEVELS):
        turned = rest @ rotation(dims, level)
        signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(dims)
        aligned[:, level] = (turned * signs).sum(axis=1)
        codes[:, level] = _packed(turned >= 0)
        rest = (turned - aligned[:, level, None] * signs) @ rotation(dims, level).T
        left[:, level] = np.sqrt((rest * rest).sum(axis=1))
    return codes, aligned, left


def _packed(bits: np.ndarray) -> np.ndarray:
    held = np.zeros((len(bits), -(-bits.shape[1] // 64) * 8), np.uint8)
    packed = np.packbits(bits, axis=1)
    held[:, : packed.shape[1]] = packed
    return held.view(np.uint64)


class Anchor:
    """An anchor's rotated components as bit planes, to meet one-bit codes by counting common bits."""

    def __init__(self, vector: np.ndarray):
        self.vector, dims = vector, len(vector)
        self.length = float(np.sqrt((vector.astype(np.float64) ** 2).sum()))
        self._planes, self._terms = [], []
        for level in range(LEVELS):
            turned = vector @ rotation(dims, level)
            low, step = turned.min(), (turned.max() - turned.min()) / (2**PLANES - 1) or 1.0
            whole = np.rint((turned - low) / step).astype(np.int64)
            rounded = low + step * whole
            planes = [_packed((whole[None] >> i & 1).astype(bool))[0] for i in range(PLANES)]
            self._planes.append(planes)
            self._terms.append((low, step, rounded.sum(), np.abs(turned - rounded).sum() / np.sqrt(dims), np.sqrt(dims)))

    def along(self, level: int, codes: np.ndarray) -> tuple[np.ndarray, float]:
        """The anchor's share along each code vector, and by how much it can be wrong at most."""
        low, step, total, error, root = self._terms[level]
        common = np.zeros(len(codes))
        for i, plane in enumerate(self._planes[level]):
            common += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) * (step * (1 << i))
        positive = common + low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        return (2 * positive - total) / root, error


def best_in_windows(anchor: Anchor, rows: dict[str, np.ndarray], at: np.ndarray, windows: np.ndarray, k: int):
    """For each window (lowest, highest score) the ``k`` best of the rows ``at``: window, row, exact score.

    A row's score lies within an interval around the estimate from its codes,
    as wide as the Cauchy-Schwarz inequality allows for what they leave over.
    With each level, rows stay whose interval reaches a window and isn't below
    the lower ends of ``k`` rows that lie inside the window for certain. The
    integer scores of those that are left decide.
    """
    estimate, slack = np.zeros(len(at)), np.zeros(len(at))
    for level in range(LEVELS):
        share, error = anchor.along(level, rows["codes"][at, level])
        estimate += share * rows["aligned"][at, level]
        slack += error * np.abs(rows["aligned"][at, level])
        reach = slack + anchor.length * rows["left"][at, level] * (1 + 1e-9) + 1e-6 * (1 + anchor.length)
        low, high = estimate - reach, estimate + reach
        stays = np.zeros(len(at), bool)
        for least, most in windows:
            inside = (high >= least) & (low <= most)
            certain = low[(low >= least) & (high <= most)]
            if len(certain) >= k:
                inside &= high >= np.partition(certain, len(certain) - k)[len(certain) - k]
            stays |= inside
        at, estimate, slack = at[stays], estimate[stays], slack[stays]
    scores = rows["vector"][at] @ anchor.vector
    for number, (least, most) in enumerate(windows):
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        best = inside[np.lexsort((rows["id"][at[inside]], -scores[inside]))[:k]]
        yield number, at[best], scores[best]


def _columns(table: pa.Table) -> dict[str, np.ndarray]:
    n = table.num_rows
    column = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]).reshape(n, LEVELS, -1)
    vector = np.stack([np.frombuffer(x.as_buffer(), np.int64) for x in table["vector"]])
    return {
        "id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": vector, "codes": column("codes", np.uint64),
        "aligned": column("aligned", np.float64)[:, :, 0], "left": column("left", np.float64)[:, :, 0],
    }


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows in each anchor's windows, among rows of its label or of the other labels.

    Rows and anchors are dealt into blocks by id; each pair of blocks is one
    group, so no group grows with the table or with a common label.
    """
    count = lambda x, size: max(1, -(-x.count() // size))
    row_blocks = max(count(rows, ROWS), min(shuffle_partitions(rows.sparkSession), count(rows, 1000)))
    anchor_blocks = count(anchors, ANCHORS)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda x: [F.col(name).alias(name) for name in x.columns]  # grouped tables must not share columns
    held = rows.select(*own(rows), block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    wanted = anchors.withColumn("anchor_block", block(anchor_blocks)).select(*own(anchors), "anchor_block", every(row_blocks).alias("row_block"))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        both = (held, wanted) if held.num_rows and wanted.num_rows else ()
        sizes = [np.array([x.as_buffer().size for x in t["vector"]], np.int64) for t in both] or ([], [])
        for size in np.intersect1d(*sizes):
            rows = _columns(held.filter(pa.array(sizes[0] == size)))
            for anchor in wanted.filter(pa.array(sizes[1] == size)).to_pylist():
                alike = rows["label"] == anchor["label"]
                at = np.flatnonzero((alike if same_label else ~alike) & (rows["id"] != anchor["id"]))
                windows = np.array([(x["least"], x["most"]) for x in anchor["windows"]], np.int64)
                vector = np.frombuffer(anchor["vector"], np.int64)
                for number, best, scores in best_in_windows(Anchor(vector), rows, at, windows, k):
                    found += [(anchor["id"], int(windows[number, 1]), i, s) for i, s in zip(rows["id"][best].tolist(), scores.tolist())]
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(4)], ["anchor_id", "most", "id", "score"])

    key = ["row_block", "anchor_block"]
    return held.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInArrow(search, "anchor_id long, most long, id long, score long")


def _first(found: DataFrame, keys: list[str], k: int, rank: str) -> DataFrame:
    order = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn(rank, order).where(F.col(rank) <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best-scoring rows of other labels below it.

    Components x count as floor(scale * x), and a score is the exact inner
    product of two rows. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores. Negatives of a positive are the
    ``negatives`` highest-scoring rows of other labels that score no more than
    the positive and at least ``least_percent`` of it. Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Rows take no part if the id or label is null, or if the
    vector is null, empty, holds null or non-finite components, or is so long
    that scores could leave 64 bits. Of rows with one id, the one with the
    greatest label and vector counts. Only vectors of one length are compared.
    """
    whole = F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors[id].isNotNull() & vectors[label].isNotNull() & (F.size(vectors[vector]) > 0) & (length < MOST)
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        vectors[id].cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        vectors[label].cast("long").alias("label"), whole.cast("array<long>").alias("whole"),
    )
    rows = rows.groupBy("id", "is_anchor").agg(F.max(F.struct("label", "whole")).alias("row")).select("id", "is_anchor", "row.*")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["whole"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                held = part["whole"].flatten().to_numpy().reshape(-1, size)
                found = [held, *one_bit_codes(held)]
                packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in found]
                yield pa.RecordBatch.from_arrays([part["id"], part["is_anchor"], part["label"], *packed], names)

    names = ["id", "is_anchor", "label", "vector", "codes", "aligned", "left"]
    schema = "id long, is_anchor boolean, label long, vector binary, codes binary, aligned binary, left binary"
    coded = saved(rows.mapInArrow(tidy(encode), schema), "one-bit-codes")
    rows, anchors = coded.drop("is_anchor"), coded.where("is_anchor").select("id", "label", "vector")
    window = lambda least, most: F.struct(least.cast("long").alias("least"), most.cast("long").alias("most"))
    anywhere = F.array(window(F.lit(-(1 << 62)), F.lit(1 << 62)))
    near = _search(rows, anchors.withColumn("windows", anywhere), True, positives)
    near = saved(_first(near, ["anchor_id"], positives, "place").select("anchor_id", F.col("id").alias("positive_id"), "score"), "positives")
    least = F.expr(f"(score * {int(least_percent)} + 99) div 100")
    windows = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_set(window(least, F.col("score"))).alias("windows"))
    below = _search(rows, anchors.join(windows, anchors["id"] == windows["anchor_id"]).drop("anchor_id"), False, negatives)
    below = _first(below, ["anchor_id", "most"], negatives, "rank").withColumnRenamed("score", "negative_score")
    pairs = near.withColumnRenamed("score", "most").join(below, ["anchor_id", "most"])
    return pairs.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("most").alias("positive_score"), "negative_score"
    )
