"""Encoding whole text columns with a public tokenizer, each distinct word chunk once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from ledgerline.llm.textarrays import Fingerprints, chunk_starts, flat_ranges, mixed, slices, utf8_bytes

REMEMBERED = 3_000_000
"""Chunks a worker remembers before it starts anew; bounds its memory, not the result."""
SLICE_BYTES = 2 << 20
AT_ONCE = 4_000


def _leading_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each range as one number, with the range's length mixed in."""
    held = np.zeros(len(starts), np.uint64)
    for k in range(8):
        at = starts + k
        inside = at < ends
        held[inside] |= data[at[inside]].astype(np.uint64) << np.uint64(8 * k)
    return held + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class ChunkEncoder:
    """Token ids of texts from the ids of their word chunks, which a worker remembers.

    ``encode_many`` maps a list of strings to their lists of ids. Words repeat,
    so most chunks of a batch are known from earlier ones. A chunk is known by
    a 64-bit fingerprint together with its length and first eight bytes.
    ``before_signs`` makes a word and the signs after it two chunks.
    """

    def __init__(
        self, encode_many: Callable[[list[str]], list], remembered: int = REMEMBERED, at_once: int = AT_ONCE, before_signs: bool = False
    ):
        self._encode_many, self._remembered, self._at_once = encode_many, remembered, at_once
        self._before_signs = before_signs
        self._forget()

    def _forget(self) -> None:
        self._prints, self._leads = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int64)
        self._ids, self._first = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def _find(self, prints: np.ndarray, leads: np.ndarray) -> np.ndarray:
        """Each chunk's entry, or -1."""
        if not len(self._prints):
            return np.full(len(prints), -1)
        order = np.argsort(prints)  # a sorted search stays within the processor's cache
        at = np.empty(len(prints), np.int64)
        at[order] = np.searchsorted(self._prints, prints[order])
        at = np.minimum(at, len(self._prints) - 1)
        return np.where((self._prints[at] == prints) & (self._leads[at] == leads), self._entries[at], -1)

    def _learn(self, texts: list[str], prints: np.ndarray, leads: np.ndarray) -> np.ndarray:
        first = len(self._first) - 1
        for k in range(0, len(texts), self._at_once):
            encoded = self._encode_many(texts[k : k + self._at_once])
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            end, total = int(self._first[-1]), int(lengths.sum())
            if end + total > len(self._ids):
                self._ids = np.concatenate([self._ids[:end], np.zeros(max(total, end // 2), np.uint32)])
            self._ids[end : end + total] = np.fromiter(chain.from_iterable(encoded), np.uint32, total)
            self._first = np.concatenate([self._first, end + np.cumsum(lengths)])
        entries = np.arange(first, first + len(texts))
        order = np.argsort(prints)
        at = np.searchsorted(self._prints, prints[order])
        self._prints = np.insert(self._prints, at, prints[order])
        self._leads = np.insert(self._leads, at, leads[order])
        self._entries = np.insert(self._entries, at, entries[order])
        return entries

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows end to end, and where each row's ids begin (one more entry than rows)."""
        cuts = chunk_starts(data, starts, self._before_signs)
        if not len(cuts):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        ends = np.append(cuts[1:], len(data))
        coded = pa.array(mixed(Fingerprints(data).of(cuts, ends))).dictionary_encode()
        codes, prints = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        example = np.zeros(len(prints), np.int64)
        example[codes] = np.arange(len(codes))
        begin, end = cuts[example], ends[example]
        leads = _leading_bytes(data, begin, end)
        if len(self._prints) + len(prints) > self._remembered:
            self._forget()
        entries = self._find(prints, leads)
        new = np.flatnonzero(entries < 0)
        if len(new):
            held = data.tobytes()
            texts = [held[i:j].decode("utf-8", "replace") for i, j in zip(begin[new].tolist(), end[new].tolist())]
            entries[new] = self._learn(texts, prints[new], leads[new])
        entry = entries[codes]
        lengths = self._first[entry + 1] - self._first[entry]
        ids = self._ids[flat_ranges(self._first[entry], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(cuts, starts)]

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Slices of the column: first and last row, their ids end to end, and where each row's begin."""
        data, starts = utf8_bytes(texts)
        for first, last in slices(starts, SLICE_BYTES):
            begin, end = starts[first], starts[last]
            yield first, last, *self.encode(data[begin:end], starts[first : last + 1] - begin)


_encoders: dict[str, ChunkEncoder] = {}


def file_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a ``tokenizers`` file; special tokens in a text are ordinary text."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        _encoders[path] = ChunkEncoder(
            lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        )
    return _encoders[path]
