"""Spelling variants of the words in a corpus, found with PartEnum signatures."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textarrays import LETTERS, Fingerprints, flat_ranges, mixed, slices, utf8_bytes
from ledgerline.llm.work import saved, tidy

WORD_BYTES = 1 << 18
"""Bytes of text that a task splits into words at a time, or one longer text; few enough for the processor's cache."""
ONE_APART, TWO_APART = 2, 3
"""Parts that the letters are dealt into for words that differ in one or in two members of their letter sets.

They agree on all parts but one, or but two; every choice of that many parts gives one signature.
"""
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PAIR_LEAD = 0xC3
"""First UTF-8 byte of the letters from U+00C0 to U+00FF; the second one follows no other rule."""


def letter_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case with a space for every byte outside words, and the first and end byte of each word."""
    lead = data == PAIR_LEAD
    inside = LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    filled = starts[:-1][starts[1:] > starts[:-1]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    ends[:-1] &= ~inside[1:]
    ends[filled[1:] - 1] = inside[filled[1:] - 1]
    return np.where(inside, LOWER[data], np.uint8(32)), np.flatnonzero(begins), np.flatnonzero(ends) + 1


def code_points(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many letters each word has; those beyond ASCII take two bytes."""
    pairs = np.concatenate([[0], np.cumsum(data == PAIR_LEAD, dtype=np.int32)])
    return end - begin - (pairs[end] - pairs[begin])


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3, text: str = "text") -> DataFrame:
    """The different words of all texts, with how often they occur: word, n.

    Words are longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z in lower case. Those with fewer than ``least_length`` code points or
    fewer than ``least_count`` occurrences are left out. Occurrences are added
    up within each task first. Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_bytes(batch["text"])
            for first, last in slices(starts, WORD_BYTES):
                part = data[starts[first] : starts[last]]
                part, begin, end = letter_runs(part, starts[first : last + 1] - starts[first])
                long_enough = code_points(part, begin, end) >= least_length
                begin, end = begin[long_enough], end[long_enough]
                _, at, n = np.unique(Fingerprints(part).of(begin, end), return_index=True, return_counts=True)
                lengths = end[at] - begin[at]
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                held = part[flat_ranges(begin[at], lengths)]
                words = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(held))
                yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    counted = docs.select(docs[text].alias("text")).mapInArrow(tidy(count), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(letters: np.ndarray, word: np.ndarray, words: int, parts: int, agreed: int) -> np.ndarray:
    """Per word one signature for each choice of ``agreed`` out of ``parts`` parts of its letter set.

    ``letters`` holds the code points of all words and ``word`` the word of each.
    A word stands for the set of its letters, each with a number that tells
    repetitions apart: "letter" is {e1, e2, l1, r1, t1, t2}. A hash deals the
    members of all sets into parts.
    """
    order = np.lexsort((letters, word))
    letters, word = letters[order].astype(np.uint64), word[order]
    place = np.arange(len(letters))
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
    repetition = place - np.maximum.accumulate(np.where(new, place, 0))
    members = mixed(letters * np.uint64(1 << 20) + repetition.astype(np.uint64) + np.uint64(1))
    sums = np.zeros((words, parts), np.uint64)
    np.add.at(sums, (word, (members % np.uint64(parts)).astype(np.int64)), members)
    found = []
    for number, chosen in enumerate(itertools.combinations(range(parts), agreed)):
        value = np.full(words, number + 1, np.uint64)
        for part in chosen:
            value = mixed(value * np.uint64(31) + sums[:, part])
        found.append(value)
    return np.stack(found, axis=1)


def _stretches(word: str, length: int) -> tuple[int, int, int]:
    """Checksums of the word's first ``length // 2`` letters, of the last ones that make up ``length``, and of its quarters."""
    left, size = length // 2, len(word)
    quarters = b"".join(zlib.crc32(word[size * i // 4 : size * (i + 1) // 4].encode()).to_bytes(4)[:2] for i in range(4))
    return zlib.crc32(word[:left].encode()), zlib.crc32(word[size - length + left :].encode()), int.from_bytes(quarters)


def _signed(parts: int, apart: int, shorter_by: int):
    """Rows for words as they meet words that are ``shorter_by`` letters shorter."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            lengths = np.array([len(x) for x in texts])
            letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            found = signatures(letters, np.repeat(np.arange(len(texts)), lengths), len(texts), parts, parts - apart)
            left, right, quarters = np.array([_stretches(x, len(x) - shorter_by) for x in texts], np.uint64).reshape(-1, 3).T
            found = mixed(found + (lengths - shorter_by).astype(np.uint64)[:, None])
            found = mixed(np.concatenate([found ^ left[:, None], ~found ^ right[:, None]], axis=1))
            each = np.repeat(np.arange(len(texts)), found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel().view(np.int64)), batch["word"].take(pa.array(each)), pa.array(quarters.view(np.int64)[each])],
                ["signature", "word", "quarters"],
            )

    return sign


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of different words that one inserted, deleted or replaced code point turns into each other.

    With one letter inserted, the letter sets of two words differ in one
    member; with one replaced, in two. So they share a signature of the parts
    that they agree on. The edit also leaves the first or the second half of
    the word as it is, so each signature is joined together with either half.
    Candidates of equal length then need three equal quarters at least, and all are
    compared letter by letter. ``words`` has a column word without repeats;
    each pair comes once, the shorter word first.
    """
    signed = lambda *how: words.select("word").mapInArrow(tidy(_signed(*how)), "signature long, word string, quarters long")
    shorter, longer, equal = signed(ONE_APART, 1, 0), signed(ONE_APART, 1, 1), signed(TWO_APART, 2, 0)
    changed = F.col("a.quarters").bitwiseXOR(F.col("b.quarters"))
    quarters = [(changed.bitwiseAND(F.lit(0xFFFF << 16 * i if i < 3 else -(1 << 48))) != 0).cast("int") for i in range(4)]
    one_replaced = (sum(quarters) <= 1) & (F.col("a.word") < F.col("b.word"))
    found = []
    for a, b, close in ((shorter, longer, F.lit(True)), (equal, equal, one_replaced)):
        same = F.col("a.signature") == F.col("b.signature")
        met = a.alias("a").join(b.alias("b"), same & close & (F.levenshtein("a.word", "b.word", 1) == 1))
        found.append(met.select(F.col("a.word").alias("a"), F.col("b.word").alias("b")))
    return found[0].union(found[1]).distinct()


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Group words with their likelier spellings.

    ``words`` has columns word and n (occurrences). A word's form is the most
    frequent word at one edit from it (ties: first in code-point order), if
    that is at least ``ratio`` times as frequent, else null. Its root is where
    following forms ends. A ratio of at least two keeps such chains short.

    Returns one row per word: word, form, root, n, n_near (words at one edit),
    form_n. Repeated words are added up; null words take no part.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = saved(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = saved(one_edit_pairs(words.select("word")), "near-words")
    links = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    rated = links.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = rated.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    chosen = words.join(best, "word", "left").withColumn("likelier", -F.col("best.order") >= ratio * F.col("n"))
    forms = saved(chosen.select(
        "word", F.when(F.col("likelier"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("likelier"), -F.col("best.order")).alias("form_n"),
    ), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms from each word that has one ends; every step doubles how far words look ahead."""
    ahead = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(ahead.join(onward, "root", "left"), "roots")
        ahead = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return ahead
