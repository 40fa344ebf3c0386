"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import near_copies as near
from ledgerline.llm.components import connected_components
from ledgerline.llm.exact_copies import drop_exact_copies, exact_copies
from ledgerline.llm.repeated_passages import cut_repeated_passages, repeated_passages
from ledgerline.llm.work import prepared
from tests.llm.texts import SCHEMA, odd_documents, words


@pytest.fixture(scope="module")
def docs(spark):
    return prepared(spark).createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return prepared(spark).createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies_match_groups_of_equal_texts(docs, keep):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[text or ""].append(doc_id)
    choose = max if keep == "largest" else min
    expected = []
    for text, ids in groups.items():
        best = choose((x for x in ids if x is not None), default=None)
        expected += [(x, best, len(ids), x == best, hashlib.sha256(text.encode()).hexdigest()) for x in ids]
    found = exact_copies(docs, keep=keep).drop("keep_rows").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_one_row_of_each_text_stays_with_its_columns(docs, nothing):
    found = drop_exact_copies(docs)
    assert found.columns == docs.columns
    assert sorted(x.text or "" for x in found.collect()) == sorted({x[1] or "" for x in odd_documents()})
    assert drop_exact_copies(nothing).count() == exact_copies(nothing).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)] + [(130, 100)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (5, 6), (6, 5)], "a long, b long")
    found = {x.node: x.component for x in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 131)} | {5: 5, 6: 5}


def test_signatures_estimate_probability_jaccard_of_weights():
    a, b = {1: 3.0, 2: 1.0, 3: 2.0, 4: 1.0}, {1: 1.0, 2: 2.0, 3: 2.0, 5: 1.0}
    shared = [x for x in a if x in b]
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b) for i in shared)
    items = np.array([*a, *b], np.uint64) * np.uint64(977)
    weights, bounds = np.array([*a.values(), *b.values()]), np.array([0, len(a), len(a) + len(b)])
    found = near.prob_min_hash(items, weights, bounds, 20_000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.02


def brute_force_classes(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        split = (text or "").split()
        sets[doc_id] = {tuple(split[i : i + 5]) for i in range(max(1, len(split) - 4))} if split else set()
    member = {x: x for x in sets}
    for a in sets:
        for b in sets:
            if a is not None and b is not None and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((member[a], member[b]))
                member = {x: low if y == high else y for x, y in member.items()}
    return member


def test_near_copies_match_brute_force(spark, docs, nothing):
    changed = []
    for i in range(40):
        text = words(9, 100)
        text[i] = f"new{i}"
        changed.append((1000 + i, " ".join(text), None, None, None))
    expected = brute_force_classes(odd_documents() + changed)
    found = near.near_copies(docs.union(spark.createDataFrame(changed, SCHEMA))).collect()
    assert len(found) == len(odd_documents()) + 40
    assert {x.doc_id: x.class_id for x in found} == expected
    assert near.near_copies(nothing).count() == 0
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == set(brute_force_classes(odd_documents()).values())


def test_a_passage_that_one_copy_repeats_hides_no_link(spark):
    rows = []
    for i in range(20):
        text = " ".join(words(100 + i, 200))
        rows += [(i, text, None, None, None), (100 + i, text + " say it over again now" * 300, None, None, None)]
    found = near.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.doc_id: x.class_id for x in found} == {x[0]: x[0] % 100 for x in rows}


def test_groups_larger_than_a_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 5)
    rows = []
    for i in range(30):
        text = words(9, 100)
        text[i] = f"new{i}"
        rows.append((i, " ".join(text), None, None, None))
    found = near.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.doc_id: x.class_id for x in found} == brute_force_classes(rows)


def test_a_long_chain_of_unlike_texts_meets_band_by_band(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    chain = [(i + j, i, 2) for i in range(1000) for j in (0, 1)]
    copies = [(5000 + i, 9000 + band, 15) for i in range(15) for band in range(16)]
    shared = spark.createDataFrame(chain + copies, "profile long, band long, n long")
    components = connected_components(shared.selectExpr("profile a", "if(profile < 5000, band, 5000) b"))
    found = {x.profile: {tuple(g) for g in x.groups} for x in near.comparison_groups(shared, components).collect()}
    bands = {i: {(band, 2) for band in (i - 1, i) if 0 <= band < 1000} for i in range(1001)}
    assert {i: {(band, 1) for band, _ in x} for i, x in bands.items()} == {i: x for i, x in found.items() if i < 5000}
    assert {i: x for i, x in found.items() if i >= 5000} == {5000 + i: {(5000, 2)} for i in range(15)}


def test_a_chain_of_texts_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 3)
    stream = words(12, 900)
    rows = [(i, " ".join(stream[i * 8 : i * 8 + 100]), None, None, None) for i in range(60)]
    rows += [(100 + i, " ".join(stream[i * 30 : i * 30 + 100]), None, None, None) for i in range(25)]
    found = near.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.doc_id: x.class_id for x in found} == brute_force_classes(rows)


def brute_force_cuts(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(x[i : i + length] for x in texts for i in range(len(x) - length + 1))
    kept = []
    for text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = True
        kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
    return kept


def test_repeated_passages_match_brute_force(docs, nothing):
    rows = odd_documents()
    expected = brute_force_cuts([(x[1] or "").encode() for x in rows], 200)
    found = repeated_passages(docs).collect()
    assert Counter((x.doc_id, bytes(x.kept)) for x in found) == Counter(zip((x[0] for x in rows), expected))
    for row in found:
        assert row.n_bytes == len(row.kept) + sum(x.length for x in row.spans)
    cut = cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    assert Counter(x.text for x in cut.collect()) == Counter(
        None if row[1] is None else kept.decode("utf-8", "ignore") for row, kept in zip(rows, expected)
    )
    assert repeated_passages(nothing).count() == cut_repeated_passages(nothing).count() == 0


def test_shingles_of_short_and_blank_texts():
    items, counts, bounds = next(near.shingles(pa.array(["a b", "", "a b c d e f", None, "x " * 50])))
    assert np.diff(bounds).tolist() == [1, 0, 2, 0, 1] and counts.tolist() == [1, 1, 1, 46]
