"""From crawled documents to packed training sequences, in stages that each read what the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_copies import drop_exact_copies
from ledgerline.llm.jobs import pack
from ledgerline.llm.language import fit_language_centroids, language_of
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.repeated_passages import cut_repeated_passages
from ledgerline.llm.work import prepared, saved
from ledgerline.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in; texts without letters go.

    Without any labelled document no language is known, and all documents stay.
    """
    prepared(spark)
    model = fit_language_centroids(docs)
    if not model.languages:
        return docs
    return docs.where(~language_of(model)(F.col("text"))["rejected"])


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    prepared(spark)
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    prepared(spark)
    return drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once; n_chars follows the text."""
    prepared(spark)
    return cut_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that fill the training sequences."""
    prepared(spark)
    return pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identified_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
