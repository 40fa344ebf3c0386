"""Byte-level BPE encoding and decoding with recursive SQL in an embedded database."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textarrays import slices
from ledgerline.llm.tokens import ChunkEncoder
from ledgerline.llm.work import shuffle_partitions, tidy

REMEMBERED = 1_200_000
AT_ONCE = 25_000
PART, OVERLAP = 160, 64
"""Bytes that are contracted at once of a longer word, and how many of them the next part begins with."""
PARTS_AT_ONCE = 1000
DECODED_IDS = 1 << 18

# Packs a candidate pair as (rank of the merged token, position, next position), so that the smallest value of a
# word is its leftmost pair of minimum rank.
PAIRS = """
    SELECT word, pos, tok, lead(tok) OVER byword AS next_tok, lead(pos) OVER byword AS next_pos
    FROM steps WHERE live WINDOW byword AS (PARTITION BY word ORDER BY pos)
"""

CONTRACT_ONE = f"""
WITH RECURSIVE steps(word, pos, tok, live) AS (
    SELECT word, pos, tok, true FROM words
    UNION ALL
    SELECT word, pos, CASE WHEN pos = (best >> 23) & 8388607 THEN (best >> 46)::INTEGER ELSE tok END, best IS NOT NULL
    FROM (
        SELECT p.word, p.pos, p.tok,
               min((m.merged::BIGINT << 46) | (p.pos::BIGINT << 23) | p.next_pos) OVER (PARTITION BY p.word) AS best
        FROM ({PAIRS}) p LEFT JOIN merges m ON p.tok = m.left_tok AND p.next_tok = m.right_tok
    ) WHERE best IS NULL OR pos <> best & 8388607
)
SELECT word, tok FROM steps WHERE NOT live ORDER BY word, pos
"""

# Contracts all occurrences of the minimum-rank pair in one step where no pair that this creates can rank lower.
# In a run of overlapping occurrences (a a a) every second one counts.
CONTRACT_ALL = f"""
WITH RECURSIVE steps(word, pos, tok, live) AS (
    SELECT word, pos, tok, true FROM words
    UNION ALL
    SELECT word, pos, CASE WHEN chosen THEN best ELSE tok END, best IS NOT NULL
    FROM (
        SELECT *, coalesce(lag(chosen) OVER (PARTITION BY word ORDER BY pos), false) AS taken
        FROM (
            SELECT *, hit AND (hit_no = 1 OR (alone AND
                       row_number() OVER (PARTITION BY word, hit, place - hit_no ORDER BY pos) % 2 = 1)) AS chosen
            FROM (
                SELECT *, row_number() OVER (PARTITION BY word, hit ORDER BY pos) AS hit_no
                FROM (
                    SELECT *, coalesce(merged = best, false) AS hit FROM (
                        SELECT p.word, p.pos, p.tok, m.merged, m.alone,
                               row_number() OVER (PARTITION BY p.word ORDER BY p.pos) AS place,
                               min(m.merged) OVER (PARTITION BY p.word) AS best
                        FROM ({PAIRS}) p LEFT JOIN merges m ON p.tok = m.left_tok AND p.next_tok = m.right_tok
                    )
                )
            )
        )
    ) WHERE NOT taken
)
SELECT word, tok FROM steps WHERE NOT live ORDER BY word, pos
"""

DECODE = """
SELECT doc, string_agg(hex, '' ORDER BY pos) AS hex FROM ids JOIN vocabulary USING (id) GROUP BY doc
"""


def _joints(edges: list[np.ndarray]) -> np.ndarray:
    """Where each part and the next have the same token: its end, or -1 where they share none."""
    found = np.full(len(edges) - 1, -1)
    for i, (one, other) in enumerate(zip(edges[:-1], edges[1:])):
        one = one[np.searchsorted(one, other[0]) :]
        begins = np.intersect1d(one[:-1], other[:-1], assume_unique=True)
        ends = one[np.searchsorted(one, begins) + 1]
        same = np.flatnonzero(ends == other[np.searchsorted(other, begins) + 1])
        if len(same):
            found[i] = ends[same[len(same) // 2]]
    return found


class BytePairs:
    """A rank file's vocabulary in an embedded database of the worker's own."""

    def __init__(self, path: str, pattern: str, ranks_text: bytes):
        lines = [x.split() for x in ranks_text.splitlines() if x.strip()]
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._split = regex.compile(pattern)
        self._bytes = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        self._base = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "200MB"})
        pairs = [
            (self._ranks[token[:cut]], self._ranks[token[cut:]], rank)
            for token, rank in self._ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self._ranks and token[cut:] in self._ranks
        ]
        left, right, merged = (np.array(x, np.int32) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int32)] * 3
        later = np.full(max(self._ranks.values()) + 1, 2**31 - 1)
        np.minimum.at(later, left, merged)
        np.minimum.at(later, right, merged)
        self._sizes = np.zeros(len(later), np.int64)
        self._sizes[list(self._ranks.values())] = [len(x) for x in self._ranks]
        self._load("merges", {"left_tok": left, "right_tok": right, "merged": merged, "alone": later[merged] > merged})
        self._load("vocabulary", {"id": list(self._ranks.values()), "hex": [x.hex() for x in self._ranks]})
        self.encoder = ChunkEncoder(self.encode_many, REMEMBERED, AT_ONCE, before_signs=True)

    def _load(self, name: str, columns: dict) -> None:
        self._base.register("given", pa.table(columns))
        self._base.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._base.unregister("given")

    def _contract(self, words: list[bytes], query: str) -> list[np.ndarray]:
        """Merge each word's bytes until no pair is in the vocabulary."""
        if not words:
            return []
        sizes = np.array([len(x) for x in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        first = np.cumsum(sizes) - sizes
        self._base.register(
            "words",
            pa.table(
                {
                    "word": word,
                    "pos": (np.arange(len(word)) - first[word]).astype(np.int32),
                    "tok": self._bytes[np.frombuffer(b"".join(words), np.uint8)],
                }
            ),
        )
        found = self._base.execute(query).fetchnumpy()
        self._base.unregister("words")
        return np.split(np.asarray(found["tok"]), np.searchsorted(found["word"], np.arange(1, len(words))))

    def _contract_long(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of words of any length, in time that follows their length.

        Overlapping parts are contracted on their own. Whether two tokens may
        stand side by side depends on these two alone, so two parts that have
        one token in common continue each other there. Parts that share none,
        as in runs of one letter, are contracted together.
        """
        begins = [np.arange(0, max(len(x) - OVERLAP, 1), PART - OVERLAP) for x in words]
        ends = [np.minimum(x + PART, len(word)) for x, word in zip(begins, words)]
        parts = [word[i:j] for word, *at in zip(words, begins, ends) for i, j in zip(*at)]
        found = (x for k in range(0, len(parts), PARTS_AT_ONCE) for x in self._contract(parts[k : k + PARTS_AT_ONCE], CONTRACT_ONE))
        ids = [[next(found) for _ in x] for x in begins]
        done, open_words = [np.zeros(0, np.int32)] * len(words), range(len(words))
        while open_words:
            wider = []
            for w in open_words:
                edges = [i + np.concatenate([[0], np.cumsum(self._sizes[x])]) for i, x in zip(begins[w], ids[w])]
                joints = _joints(edges)
                if (joints >= 0).all():
                    cuts = [0, *joints, len(words[w])]
                    kept = [x[slice(*np.searchsorted(e, cuts[k : k + 2]))] for k, (x, e) in enumerate(zip(ids[w], edges))]
                    done[w] = np.concatenate(kept)
                    continue
                first = np.flatnonzero(np.append(True, joints >= 0))
                last = np.append(first[1:], len(ids[w])) - 1
                begins[w], ends[w], ids[w] = begins[w][first], ends[w][last], [ids[w][i] for i in first]
                wider += [(w, i) for i in np.flatnonzero(last > first)]
            together = self._contract([words[w][begins[w][i] : ends[w][i]] for w, i in wider], CONTRACT_ALL)
            for (w, i), found_ids in zip(wider, together):
                ids[w][i] = found_ids
            open_words = sorted({w for w, _ in wider})
        return done

    def encode_many(self, texts: list[str]) -> list[list[int]]:
        """Ids of short texts: split by the pattern, look whole pieces up, contract the others."""
        pieces = [[x.encode() for x in self._split.findall(text)] for text in texts]
        other = list({x for found in pieces for x in found if x not in self._ranks})
        short = [x for x in other if len(x) <= PART]
        long = [x for x in other if len(x) > PART]
        ids = dict(zip(short + long, self._contract(short, CONTRACT_ONE) + self._contract_long(long)))
        known = lambda x: (self._ranks[x],) if x in self._ranks else ids[x]
        return [[int(i) for x in found for i in known(x)] for found in pieces]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each row's ids, joined in order."""
        doc = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        self._base.register("ids", pa.table({"doc": doc, "pos": np.arange(len(ids), dtype=np.int32), "id": ids.astype(np.int32)}))
        found = self._base.execute(DECODE).fetchall()
        self._base.unregister("ids")
        texts = [b""] * (len(starts) - 1)
        for row, joined in found:
            texts[row] = bytes.fromhex(joined)
        return texts


@functools.cache
def _pairs(path: str, pattern: str) -> BytePairs:
    with open(path, "rb") as file:
        return BytePairs(path, pattern, file.read())


def encode_byte_pairs(docs: DataFrame, ranks: str, pattern: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of whole texts by a rank file, each match of the split pattern on its own.

    ``ranks`` is a file of lines "base64 token, rank", present on every worker.
    No match of ``pattern`` may hold a letter and, after it, a space or a sign.
    A worker keeps the merge table in an embedded database. Each distinct word
    becomes rows of (word, position, token); a recursive query joins neighbours
    with the merge table and contracts each word's leftmost pair of minimum
    rank until none is left. Longer words are contracted in overlapping parts.

    Returns id and ids (little-endian 32-bit). Null and empty texts have no ids.
    Special tokens' strings are ordinary text. Repeated rows are each returned.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(ranks, pattern)
        for batch in batches:
            for first, last, ids, starts in pairs.encoder.encode_column(batch["text"]):
                held = pa.Array.from_buffers(
                    pa.binary(), last - first, [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, last - first), held], ["id", "ids"])

    rows = docs.select(docs[id].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    spread = rows.repartition(shuffle_partitions(docs.sparkSession), F.xxhash64("id"))
    kind = docs.schema[id].dataType.simpleString()
    return spread.mapInArrow(tidy(encode), f"id {kind}, ids binary").withColumnRenamed("id", id)


def decode_byte_pairs(encoded: DataFrame, ranks: str, pattern: str) -> DataFrame:
    """``encoded`` (any columns, and ids) with a column decoded: the bytes of its ids."""
    place = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(ranks, pattern)
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(place).fill_null(b"")]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in held])]).astype(np.int64)
            for first, last in slices(bounds, DECODED_IDS):
                texts = pairs.decode(np.concatenate(held[first:last]), bounds[first : last + 1] - bounds[first])
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "decoded"])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return encoded.mapInArrow(tidy(decode), f"{fields}, decoded binary")
