"""Shared lines, spelling variants and hard negatives against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import hard_negatives as hard
from ledgerline.llm import shared_lines as shared
from ledgerline.llm.spelling import one_edit_pairs, spelling_variants, word_counts
from ledgerline.llm.work import prepared
from tests.llm.texts import SCHEMA, odd_documents, words

LINE_ROWS = [
    (1, "Menu\nfirst\n\nlast"), (2, " menu \t\nsecond"), (3, "MENU\r\nmenu\nthird"), (4, None), (5, ""), (6, "\n\n"), (7, "x\nx\nÉte"),
    (8, "éte"), (9, "Éte\nx"), (None, "menu"), (9, "Éte\nx"), (10, "Short"), (11, "one line\n" * 5000 + "end"),
]


def brute_force_lines(rows, least, length, keep_first):
    key = lambda line: line.encode().strip().lower()
    found = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")} if len(k.decode()) >= length)
    first = {k: min((i for i, t in rows if i is not None and k in map(key, (t or "").split("\n"))), default=None) for k in found}
    out = []
    for i, text in rows:
        lines, kept, spared = (text or "").split("\n"), [], set()
        for line in lines:
            spare = keep_first and first.get(key(line)) == i and key(line) not in spared
            if found[key(line)] < least or spare:
                kept.append(line)
            spared.add(key(line))
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


@pytest.mark.parametrize("least, length, keep_first", [(2, 1, False), (3, 4, False), (2, 1, True), (99, 1, False)])
def test_shared_lines_leave_every_document(spark, least, length, keep_first):
    docs = prepared(spark).createDataFrame([(*x, 1) for x in LINE_ROWS], "doc_id long, text string, key int")
    found = shared.shared_lines(docs, least, length, keep_first)
    assert Counter(map(tuple, found.collect())) == brute_force_lines(LINE_ROWS, least, length, keep_first)


def test_full_filters_change_no_result(spark, monkeypatch):
    rows = [(i, "\n".join(words(i % 40, 30))) for i in range(120)]
    full = lambda lines, slices: np.full(slices * shared.SLICE_BITS // 8, 255, np.uint8)
    monkeypatch.setattr(shared, "seen_twice", full)
    docs = prepared(spark).createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, shared.shared_lines(docs, 3).collect())) == brute_force_lines(rows, 3, 1, False)


def test_no_documents_have_no_lines_and_no_words(spark):
    nothing = prepared(spark).createDataFrame([], SCHEMA)
    assert shared.shared_lines(nothing).count() == 0
    assert spelling_variants(word_counts(nothing)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_are_counted_over_whole_texts(spark):
    rows = odd_documents()
    found = word_counts(prepared(spark).createDataFrame(rows, SCHEMA), 3, 2).collect()
    split = (x for _, text, *_ in rows for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    plain = Counter("".join(c.lower() if c.isascii() else c for c in x) for x in split)
    assert {x.word: x.n for x in found} == {x: n for x, n in plain.items() if len(x) >= 3 and n >= 2}


def test_pairs_and_roots_match_brute_force(spark):
    chosen = random.Random(4)
    texts = {"".join(chosen.choice("abé") for _ in range(chosen.randint(1, 7))) for _ in range(300)} | {"", "x" * 300, "x" * 301}
    counts = {x: chosen.choice([3, 3, 7, 20, 50, 130]) for x in sorted(texts)}
    table = prepared(spark).createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    near = {x: [y for y in texts if one_edit(x, y)] for x in texts}
    pairs = one_edit_pairs(table.where("word is not null")).collect()
    assert {frozenset(x) for x in pairs} == {frozenset((x, y)) for x in texts for y in near[x]}
    assert len(pairs) == sum(map(len, near.values())) // 2
    best = {x: min(near[x], key=lambda y: (-counts[y], y), default=None) for x in texts}
    form = {x: y if y is not None and counts[y] >= 2 * counts[x] else None for x, y in best.items()}

    def root(x):
        return x if form[x] is None else root(form[x])

    expected = {(x, form[x], root(x), counts[x], len(near[x]), counts.get(form[x])) for x in texts}
    assert set(map(tuple, spelling_variants(table).collect())) == expected


def vector_rows() -> list[tuple]:
    """Vectors around a few centres, with ties, other lengths and rows that take no part."""
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.normal(size=(4, 24))
    rows = [(i, (centres[i % 4] + random_numbers.normal(size=24) / 3).tolist(), i % 3) for i in range(240)]
    rows += [(300, rows[20][1], 1), (301, rows[20][1], 2), (302, [1.0, 2.0], 1), (320, [1.0, 1.0], 1), (321, [1.0, 1.5], 0)]
    odd = [None, [], [None] * 24, [math.nan] * 24, [math.inf] * 24, [1e300] * 24]
    return rows + [(400 + i, x, 1) for i, x in enumerate(odd)] + [(None, [1.0] * 24, 1), (500, [1.0] * 24, None)]


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard, "ROWS", 70)
    monkeypatch.setattr(hard, "ANCHORS", 5)
    held = {i: (np.floor(256 * np.array(v)).astype(int), x) for i, v, x in vector_rows()[:-2] if i < 400}
    expected = []
    for a in (i for i in held if i % 20 == 0):
        score = {i: int(v @ held[a][0]) for i, (v, _) in held.items() if i != a and len(v) == len(held[a][0])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if held[i][1] == held[a][1]][:5]:
            below = [i for i in order if held[i][1] != held[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(below[:5])]
    table = prepared(spark).createDataFrame(vector_rows(), "vec_id long, embedding array<double>, label int")
    found = hard.hard_negatives(table, table["vec_id"] % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard.hard_negatives(table.limit(0), table["vec_id"] % 20 == 0).count() == 0


def test_most_rows_are_left_out_without_an_exact_score():
    random_numbers = np.random.default_rng(5)
    vectors = np.floor(256 * random_numbers.normal(size=(4000, 64)) / 8).astype(np.int64)
    codes, aligned, left = hard.one_bit_codes(vectors)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    rows = {"id": np.arange(4000), "vector": vectors.view(Counted), "codes": codes, "aligned": aligned, "left": left}
    windows = np.array([(-(1 << 62), 1 << 62)])
    (_, best, scores), = hard.best_in_windows(hard.Anchor(vectors[0]), rows, np.arange(1, 4000), windows, 5)
    exact = vectors[1:] @ vectors[0]
    assert sorted(scores, reverse=True) == sorted(exact, reverse=True)[:5]
    assert scored[0] < 400
