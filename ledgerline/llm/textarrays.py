"""NumPy views of Arrow text columns: byte buffers, rolling fingerprints, word chunks."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20230101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def utf8_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row begins (one more entry than rows).

    Null rows count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int, most_rows: int = 1 << 62) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` bytes together, or one longer row."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = int(np.searchsorted(starts, starts[first] + most, "right")) - 1
        last = min(max(last, first + 1), first + most_rows, rows)
        yield first, last
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly, one to one (in place)."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        _powers = np.full(n, BASE, np.uint64)
        _inverse_powers = np.full(n, INVERSE, np.uint64)
        _powers[0] = _inverse_powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverse_powers, out=_inverse_powers)


class Fingerprints:
    """64-bit polynomial fingerprints of any substring of a byte buffer, in constant time each."""

    def __init__(self, data: np.ndarray):
        _grow_powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = BYTE_VALUES[data]
        terms *= _powers[: len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * _inverse_powers[starts]

    def windows(self, length: int) -> np.ndarray:
        """Of every substring of one length, by its start."""
        n = max(0, len(self._sums) - length)
        return (self._sums[length : length + n] - self._sums[:n]) * _inverse_powers[:n]


SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
LETTERS, SIGNS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[list(string.ascii_letters.encode())] = True
SIGNS[list(string.punctuation.encode())] = True


def word_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word separated by ASCII white space, over all rows."""
    space = SPACES[data]
    begins = ~space
    begins[1:] &= space[:-1]
    ends = space.copy()
    ends[1:] &= ~space[:-1]
    ends[:1] = False
    inner = starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    glued = inner[~space[inner] & ~space[inner - 1]]
    begins[glued] = True
    first = np.flatnonzero(begins)
    after_row = inner[~space[inner - 1]]
    end = np.union1d(np.flatnonzero(ends), after_row)
    if len(end) < len(first):
        end = np.append(end, len(data))
    return first, end


def chunk_starts(data: np.ndarray, starts: np.ndarray, before_signs: bool = False) -> np.ndarray:
    """Where the text can be cut so that a tokenizer splits each chunk as it splits the whole.

    Cuts lie at row starts and before an ASCII space or line end that follows a
    character other than white space; no pre-token and no normalisation
    reaches across such a place. After characters that may be Unicode white
    space there is no cut. With ``before_signs``, cuts also lie between an ASCII
    letter and an ASCII sign, for tokenizers that never join the two.
    """
    cut = (data == 32) | (data == 10)
    cut[:1] = False
    before = data[:-1]
    cut[1:] &= ~SPACES[before] & (before > 32)
    at = np.flatnonzero(cut)
    wide = at[data[at - 1] >= 128]
    two, three = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    cut[wide[(two == 0xC2) | (three == 0xE1) | (three == 0xE2) | (three == 0xE3)]] = False
    if before_signs:
        cut[1:] |= SIGNS[data[1:]] & LETTERS[before]
    filled = starts[:-1][starts[1:] > starts[:-1]]
    cut[filled] = True
    return np.flatnonzero(cut)


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
