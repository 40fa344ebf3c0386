"""Exact duplicates by a tree of merges over sorted digest runs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import only, saved, shuffle_partitions, without

RUN_SCHEMA = "digest binary, n_bytes long, check long, owner int, place int, best long, n_rows long, n_best long"
KEY = ["digest", "n_bytes", "check"]


def merge_run(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of equal texts in a sorted run.

    Of each text it retains the smallest (or largest) identifier, how many rows
    hold the text and how many of those carry that identifier. Texts count as
    equal only if SHA-256, length and a second hash all agree.
    """
    choose = np.maximum if largest else np.minimum
    open_group: pa.Table | None = None
    for batch in batches:
        run = pa.Table.from_batches([batch])
        if open_group is not None:
            run = pa.concat_tables([open_group, run])
        run = run.combine_chunks()
        if not run.num_rows:
            continue
        changed = np.zeros(run.num_rows - 1, bool)
        for name in KEY:
            column = run[name]
            changed |= pc.not_equal(column.slice(1), column.slice(0, run.num_rows - 1)).to_numpy()
        first = np.concatenate([[0], np.flatnonzero(changed) + 1])
        best, n_rows, n_best = (run[x].to_numpy() for x in ("best", "n_rows", "n_best"))
        chosen = choose.reduceat(best, first)
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(best))))
        merged = run.take(pa.array(first))
        for name, values in (
            ("best", chosen),
            ("n_rows", np.add.reduceat(n_rows, first)),
            ("n_best", np.add.reduceat(np.where(best == chosen[group], n_best, 0), first)),
        ):
            merged = merged.set_column(merged.schema.get_field_index(name), merged.schema.field(name), pa.array(values))
        open_group = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if open_group is not None:
        yield from open_group.to_batches()


def exact_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "largest", fan_in: int = 8
) -> DataFrame:
    """Group equal texts; of each group the row with the smallest or largest identifier stays.

    Every partition sorts its digests into a run. Runs then meet in rounds, as
    in a binomial tree: with ``fan_in ** r`` partitions, a partition exchanges
    in each of ``r`` rounds with the ``fan_in - 1`` partners that differ from
    it in one digit, hands each the digests on its side, and merges what it
    gets. Each text shrinks to one entry per partition before every exchange,
    so a text that a third of all rows share costs one entry per partition,
    and no partition ever holds more than its share of distinct texts.

    Returns one row per input row: id, keep_id, group_size, kept, text_sha256,
    keep_rows (how many rows of the group carry keep_id). Null texts count as
    empty. A null id never stays while its group has another id. Repeated rows
    with one id share their fate and count separately in group_size. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    largest = keep == "largest"
    absent = -(2**63) if largest else 2**63 - 1
    whole = F.coalesce(docs[text], F.lit(""))
    prints = saved(
        docs.select(
            docs[id].cast("long").alias("id"),
            F.unhex(F.sha2(whole, 256)).alias("digest"),
            F.octet_length(whole).cast("long").alias("n_bytes"),
            F.xxhash64(whole).alias("check"),
        ),
        "digests",
    )
    rounds = max(1, math.ceil(math.log(shuffle_partitions(spark), fan_in) - 1e-9))
    partitions = fan_in**rounds
    merge = lambda batches: merge_run(batches, largest)
    runs = prints.select(
        *KEY,
        F.pmod(F.xxhash64("digest"), F.lit(partitions)).cast("int").alias("owner"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("place"),
        F.coalesce("id", F.lit(absent)).alias("best"),
        F.lit(1).cast("long").alias("n_rows"),
        F.lit(1).cast("long").alias("n_best"),
    )
    runs = runs.sortWithinPartitions(*KEY).mapInArrow(merge, RUN_SCHEMA)
    for r in range(rounds):
        step = fan_in**r
        digit = lambda x: F.pmod(F.floor(F.col(x) / step), F.lit(fan_in))
        met = runs.withColumn("place", (F.col("place") + (digit("owner") - digit("place")) * step).cast("int"))
        runs = met.repartitionById(partitions, F.col("place")).sortWithinPartitions(*KEY).mapInArrow(merge, RUN_SCHEMA)
    groups = runs.where("n_rows > 1").select(*KEY, "best", "n_rows", "n_best")
    best = F.when(F.col("best") != absent, F.col("best"))
    return prints.join(groups, KEY, "left").select(
        F.col("id").alias(id),
        F.when(F.col("n_rows").isNull(), F.col("id")).otherwise(best).alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        F.when(F.col("n_rows").isNull(), True).otherwise(F.col("id").eqNullSafe(best)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.coalesce("n_best", F.lit(1)).alias("keep_rows"),
    )


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """The table with one row of each text, all columns unchanged.

    If the id that stays occurs on several rows of its text, one of those rows stays.
    """
    groups = saved(exact_copies(docs, id, text, keep).withColumnRenamed(id, "id"), "copies")
    repeated = groups.where("kept and keep_rows > 1").select("id", "text_sha256")
    single = without(docs, groups.where("not kept").select("id", "text_sha256").union(repeated), id, text)
    again = only(docs, repeated, id, text)
    key = F.sha2(F.coalesce(again[text], F.lit("")), 256)
    once = again.withColumn("__sha", key).dropDuplicates([id, "__sha"]).drop("__sha")
    return single.union(once)
