"""Language identification by nearest centroid over TF-IDF vectors of byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.textarrays import slices, utf8_bytes

DIMS = 4096
SAMPLE_PER_LANGUAGE = 400
"""Labelled texts per language that the centroids are fitted on; predictions cover every row."""
CENTROIDS_PER_LANGUAGE = 3
BETWEEN = 0.25
"""Where a language's bound lies on the way from the usual affinity of texts in unlearned languages to that of its own."""
SLACK = 0.85
"""The bound is at most this share of the lowest affinity of a text in the language itself."""
DOUBT = 0.2
"""How much a text with few different n-grams gains in affinity, as chance weighs more there."""
UNKNOWN = "und"
SLICE_BYTES = 2 << 20


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per row, how often each hashed n-gram of one to three bytes occurs in the lower-cased text.

    Only letters count: digits, punctuation and white space all act as one word
    boundary. Texts of any length are read whole, piece by piece.
    """
    data, starts = utf8_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    for first, last in slices(starts, SLICE_BYTES):
        counts = np.zeros((last - first, DIMS), np.float32)
        begin, end = int(starts[first]), int(starts[last])
        for at in range(begin, end, SLICE_BYTES):
            piece = data[at : min(end, at + SLICE_BYTES)]
            around = np.concatenate([data[max(begin, at - 2) : at], piece])
            letter = ((around >= 97) & (around <= 122)) | (around >= 128)
            code = np.where(letter, around, 32).astype(np.int64)
            skip = len(around) - len(piece)
            rows = np.repeat(np.arange(last - first), np.diff(np.clip(starts[first : last + 1], at, at + len(piece))))
            grams = [code]
            grams.append(np.concatenate([[32], code[:-1]]) * 256 + code + 1000)
            grams.append(np.concatenate([[32, 32], code[:-2]])[: len(code)] * 65536 + grams[1] + 70000)
            for n, gram in enumerate(grams):
                held = letter.copy()
                if n:
                    held[1:] |= letter[:-1]
                slot = (gram * 2654435761 >> 13) % DIMS
                here = held[skip:]
                flat = rows[here] * DIMS + slot[skip:][here]
                counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
        yield counts


@dataclass(frozen=True)
class Centroids:
    """Unit centroids, their languages, the weight of each n-gram, and the lowest accepted affinity of each."""

    languages: list[str]
    centres: np.ndarray
    weights: np.ndarray
    floor: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the nearest centroid, its cosine, and the text's affinity to it."""
        vectors = counts * self.weights
        return _nearest(vectors, self.centres)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(length > 0, length, 1)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector the nearest centre, the cosine, and the text's affinity to it.

    The affinity is the centre's mean value over the text's n-grams, with an
    allowance for chance. It tells languages apart where the cosine doesn't:
    short texts and texts that repeat a word have low cosines in any language.
    """
    products = vectors @ centres.T
    best = products.argmax(axis=1)
    product = products[np.arange(len(best)), best]
    length, total = np.sqrt((vectors * vectors).sum(axis=1)), vectors.sum(axis=1)
    return best, product / np.where(length > 0, length, 1), (product + DOUBT * length) / np.where(total > 0, total, 1)


def _weights(counts: np.ndarray) -> np.ndarray:
    return (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)


def _centres(counts: np.ndarray, names: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All languages' centroids and the language of each."""
    found = {x: _clusters(_unit(counts[names == x] * weights), CENTROIDS_PER_LANGUAGE) for x in sorted(set(names))}
    return np.vstack(list(found.values())), np.array([x for x, own in found.items() for _ in own], dtype=object)


def _bounds(counts: np.ndarray, names: np.ndarray, weights: np.ndarray, centres: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """The lowest accepted affinity to each centroid.

    Each language in turn is left out of the fit; its texts then show how
    close an unlearned language comes to the others.
    """
    foreign: dict[str, list[float]] = {x: [] for x in set(names)}
    for out in sorted(foreign) if len(foreign) > 1 else ():
        known = names != out
        less = _weights(counts[known])
        others, labels = _centres(counts[known], names[known], less)
        vectors = counts[~known] * less
        for x in set(labels):
            foreign[x].append(float(np.median(_nearest(vectors, others[labels == x])[2])))
    best, _, affinity = _nearest(counts * weights, centres)
    bounds = {}
    for x, seen in foreign.items():
        # Texts nearer to another language are likely to have a wrong label.
        own = affinity[(names == x) & (languages[best] == x) & (affinity > 0)]
        if not len(own):
            bounds[x] = 0.0
            continue
        usual = float(np.median(own))
        other = max(seen, default=usual / 2)
        bounds[x] = min(other + BETWEEN * (usual - other), SLACK * float(own.min()))
    return np.array([bounds[x] for x in languages])


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from the vectors that lie farthest from those chosen before."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        held = [j for j in range(len(centres)) if (nearest == j).any()]
        centres = _unit(np.vstack([vectors[nearest == j].mean(axis=0) for j in held]))
    return centres


def fit_language_centroids(
    docs: DataFrame,
    labelled: Column | None = None,
    id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> Centroids:
    """Fit centroids on at most ``per_language`` labelled texts of each language.

    The sample takes the ids with the smallest hashes, so it is the same on
    every run. ``labelled`` restricts the rows it may come from. Rows with a
    null language or text are left out.
    """
    usable = docs[language].isNotNull() & docs[text].isNotNull()
    rows = docs.where(usable if labelled is None else usable & labelled)
    order = W.partitionBy("language").orderBy("rank", "id")
    ids = (
        rows.select(F.col(language).alias("language"), F.col(id).alias("id"), F.xxhash64(id).alias("rank"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_language)
        .select("id", F.col("language").alias("known"))
        .distinct()
    )
    sample = rows.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(ids), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for counts in ngram_counts(batch["text"]):
                yield pa.record_batch(
                    {"known": batch["known"].slice(done, len(counts)), "counts": pa.array([x.tobytes() for x in counts], pa.binary())}
                )
                done += len(counts)

    found = sample.select("text", "known").mapInArrow(count, "known string, counts binary").toArrow()
    names = np.array(found["known"].to_pylist(), dtype=object)
    if not len(names):
        return Centroids([], np.zeros((0, DIMS), np.float32), np.ones(DIMS, np.float32), np.zeros(0))
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float32).reshape(-1, DIMS)
    weights = _weights(counts)
    centres, languages = _centres(counts, names, weights)
    return Centroids(languages.tolist(), centres.astype(np.float32), weights, _bounds(counts, names, weights, centres, languages))


def language_of(model: Centroids):
    """A column function: text -> struct(lang, score, rejected).

    ``lang`` is the language of the nearest centroid and ``score`` its cosine,
    0 to 1. Null texts and texts without a letter give "und" and 0. They are
    rejected, and so is a text whose n-grams are farther from its nearest
    centroid than the model's bound, as in languages that weren't learned. Without any learned language every text is "und".
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        nearest, score, affinity = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts))
        floor = np.append(model.floor, 1.0)
        done = 0
        for counts in ngram_counts(texts) if model.languages else ():
            here = slice(done, done + len(counts))
            nearest[here], score[here], affinity[here] = model.nearest(counts)
            done += len(counts)
        score = np.clip(score, 0, 1)
        nearest[~lettered], score[~lettered] = len(names) - 1, 0.0
        return pa.StructArray.from_arrays(
            [pa.array(names[nearest].tolist(), pa.string()), pa.array(score), pa.array(affinity < floor[nearest])],
            ["lang", "score", "rejected"],
        )

    return predict
