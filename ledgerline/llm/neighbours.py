"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.work import saved, shuffle_partitions

TABLES, PROJECTIONS, PROBES, WIDTH = 4, 8, 200, 2.5
"""Hash tables, projections for each, buckets visited in each, and bucket width in standard deviations."""
FIT_ROWS = 10_000
"""Vectors that the spread of the projections is measured on; all vectors are indexed."""
PART = 20_000
"""Vectors of one bucket in one group; fuller buckets are split, and queries visit every part."""
OFFSETS = np.array(sorted(itertools.product((-1, 0, 1), repeat=PROJECTIONS), key=lambda x: sum(map(abs, x))))


def _projections(dims: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([dims, table])
    return random.normal(size=(dims, PROJECTIONS)), random.uniform(size=PROJECTIONS)


def _bucket(cells: np.ndarray, dims: int, table: int) -> np.ndarray:
    key = np.full(cells.shape[:-1], dims * TABLES + table, np.int64)
    for i in range(PROJECTIONS):
        key = key * np.int64(1000003) + cells[..., i]
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    rows = [np.frombuffer(x.as_buffer(), np.float64) for x in column]
    return np.vstack(rows) if rows else np.zeros((0, 0))


def buckets(vectors: np.ndarray, spread: float, probes: int) -> np.ndarray:
    """Bucket ids of each vector: tables times probes, the likeliest first.

    A probe moves the vector to neighbouring cells; it is the likelier to hold
    near vectors, the closer the vector lies to the borders it crosses.
    """
    found = []
    for table in range(TABLES):
        directions, shift = _projections(vectors.shape[1], table)
        place = vectors @ directions / (WIDTH * spread) + shift
        cells = np.floor(place).astype(np.int64)
        if probes == 1:
            found.append(_bucket(cells, vectors.shape[1], table)[:, None])
            continue
        inside = place - cells
        cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=2)
        total = sum(cost[:, i][:, OFFSETS[:, i] + 1] for i in range(PROJECTIONS))
        best = np.argsort(total, axis=1, kind="stable")[:, :probes]
        found.append(_bucket(cells[:, None, :] + OFFSETS[best], vectors.shape[1], table))
    return np.concatenate(found, axis=1)


class _Nearest:
    """The nearest vectors found so far for each query."""

    def __init__(self, k: int):
        self._k, self._rows = k, []

    def compare(self, queries: pa.Table, vectors: pa.Table) -> None:
        wanted, held = _matrix(queries["vector"].combine_chunks()), _matrix(vectors["vector"].combine_chunks())
        names, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        norms = (held * held).sum(axis=1)
        most = int(np.unique(ids, return_counts=True)[1].max())
        for begin in range(0, len(names), 64):
            block = wanted[begin : begin + 64]
            near = norms - 2 * block @ held.T
            for row, name in enumerate(names[begin : begin + 64]):
                k = min((self._k + 1) * most, len(ids))
                bound = np.partition(near[row], k - 1)[k - 1]
                at = np.flatnonzero(near[row] <= bound + 1e-9 * (1 + abs(bound) + norms.max()))
                at = at[ids[at] != name]
                exact = np.sqrt(((held[at] - block[row]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], exact))
                if most > 1:
                    best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])]
                best = best[: self._k]
                self._rows.append((np.full(len(best), name), ids[at][best], exact[best]))

    def table(self) -> pa.Table:
        if not self._rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query, ids, score = (np.concatenate(x) for x in zip(*self._rows))
        order = np.lexsort((ids, score, query))
        query, ids, score = query[order], ids[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
        query, ids, score = query[new], ids[new], score[new]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self._k
        return pa.table({"query_id": query[kept], "id": ids[kept], "score": score[kept]})


def _search(vectors: DataFrame, queries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Compare queries with the vectors of their length whose keys are equal; several keys share a group of Spark's."""
    vectors, queries = (x.withColumn("size", F.octet_length("vector")) for x in (vectors, queries))
    keys = [*keys, "size"]
    groups = shuffle_partitions(vectors.sparkSession)

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        nearest = _Nearest(k)
        parts = {}
        for side, table in enumerate((held, wanted)):
            if table.num_rows:
                table = table.sort_by([(x, "ascending") for x in keys])
                values = np.stack([table[x].to_numpy() for x in keys])
                cuts = np.concatenate([[0], np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
                for begin, end in zip(cuts[:-1], cuts[1:]):
                    parts.setdefault(tuple(values[:, begin]), {})[side] = table.slice(begin, end - begin)
        for both in parts.values():
            if len(both) == 2:
                nearest.compare(both[1], both[0])
        return nearest.table()

    task = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("task")
    columns = [F.col(x).alias(x) for x in ("id", "vector", *keys)]
    return (
        vectors.select(*columns, task)
        .groupBy("task")
        .cogroup(queries.select(*columns, task).groupBy("task"))
        .applyInArrow(search, "query_id long, id long, score double")
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy("score", "id")
    return found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query row the ``k`` nearest other rows found, by Euclidean distance.

    Every vector is hashed into a few tables, whose buckets are cells along
    random directions. A query visits its own and the likeliest neighbouring
    buckets of each table; what they hold is ranked by exact distance in double
    precision. A query that finds fewer than ``k`` is compared with all rows.

    Returns query_id, rank (from 1), id, score (the distance); ties go to the
    smaller id. Null and zero vectors and vectors with null or non-finite
    components take no part, rows with a null id neither. Only vectors of one
    length are near each other. Of rows with one id, the nearest counts.
    """
    spark = vectors.sparkSession
    doubles = F.transform(vectors[vector], lambda x: x.cast("double"))
    usable = (
        vectors[id].isNotNull()
        & vectors[vector].isNotNull()
        & F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(doubles, lambda x: x != 0)
    )
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        vectors[id].cast("long").alias("id"), doubles.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([np.asarray(x.values).tobytes() for x in batch["vector"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], held, batch["is_query"]], ["id", "vector", "is_query"])

    packed = saved(rows.mapInArrow(pack, "id long, vector binary, is_query boolean").dropDuplicates(), "vectors")
    sample = packed.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toArrow()["vector"].to_pylist()
    by_length = {n: np.vstack([np.frombuffer(x) for x in sample if len(x) == n]) for n in {len(x) for x in sample}}
    spread = {n: float((x @ _projections(n // 8, 0)[0]).std()) or 1.0 for n, x in by_length.items()}

    def hashed(probes: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.array([x.as_buffer().size for x in batch["vector"]])
                for size in np.unique(sizes):
                    rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                    found = buckets(_matrix(rows["vector"]), spread.get(int(size), 1.0), probes)
                    each = pa.array(np.repeat(np.arange(rows.num_rows), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [rows["id"].take(each), rows["vector"].take(each), pa.array(found.reshape(-1))], ["id", "vector", "bucket"]
                    )

        return place

    schema = "id long, vector binary, bucket long"
    index = packed.select("id", "vector").mapInArrow(hashed(1), schema)
    queries = packed.where("is_query").select("id", "vector").mapInArrow(hashed(PROBES), schema)
    full = index.groupBy("bucket").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).alias("part")
    index = index.join(full, "bucket", "left").select("id", "vector", "bucket", part)
    queries = queries.join(full, "bucket", "left").select(
        "id", "vector", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    )
    found = saved(_ranked(_search(index, queries, ["bucket", "part"], k), k), "neighbours")
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    parts = shuffle_partitions(spark)
    short = packed.where("is_query").join(served, "id", "left_anti")
    everywhere = short.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    everything = packed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    if short.isEmpty():
        rest = found.limit(0)
    else:
        rest = _ranked(_search(everything, everywhere, ["part"], k), k)
    return found.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest).select(
        "query_id", "rank", F.col("id").alias(id), "score"
    )
