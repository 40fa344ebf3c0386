"""Ready-made jobs over a folder of tables: each operator on its whole table, with a digest of what it made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe, exact_copies, hard_negatives, language, near_copies, neighbours, packing, page_text, repeated_passages, shared_lines, token_files,
)
from ledgerline.llm.work import prepared
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table

# Splits a text before byte-level BPE: contractions, then words, numbers and signs with the space before them, then space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on the driver and all workers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepared(spark), tables_dir, "documents")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies.exact_copies(_documents(spark, tables_dir))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(prepared(spark), tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files that were written and read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that also start elsewhere, and what is left."""
    return repeated_passages.repeated_passages(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its class of near duplicates."""
    return near_copies.near_copies(_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_byte_pairs(_documents(spark, tables_dir), ranks, SPLIT_PATTERN)
    return byte_bpe.decode_byte_pairs(encoded, ranks, SPLIT_PATTERN).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(prepared(spark), tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors["vec_id"] % 100 == 0)


def _held_out(id: Column) -> Column:
    return F.crc32(id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of two thirds of the documents."""
    docs = _documents(spark, tables_dir)
    model = language.fit_language_centroids(docs, ~_held_out(docs["doc_id"]))
    found = docs.select("doc_id", _held_out(docs["doc_id"]).alias("held_out"), language.language_of(model)("text").alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 tokens, one row per piece."""
    return pack(_documents(spark, tables_dir))


def anchor_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of the labels moved on by one."""
    vectors = read_table(prepared(spark), tables_dir, "embeddings")
    label = F.when(vectors["vec_id"] % 7 == 0, (vectors["label"] + 1) % 10).otherwise(vectors["label"])
    vectors = vectors.select("vec_id", "embedding", label.alias("label"))
    return hard_negatives.hard_negatives(vectors, vectors["vec_id"] % 100 == 0)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has and loses because ten documents share them, and a digest of the rest."""
    return shared_lines.shared_lines(_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def pack(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
