"""The ready-made jobs and the document pipeline over small folders of tables, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from ledgerline.llm import jobs
from ledgerline.llm.work import prepared
from tests.llm.test_duplicates import brute_force_classes, brute_force_cuts
from tests.llm.test_tokens import library_ids
from tests.llm.texts import odd_documents, words

TEXTS = {row[0]: row[1] for row in odd_documents() if row[0] is not None}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def write_documents(spark, folder: str, texts: dict, languages: dict | None = None) -> str:
    rows = [(i, text, (languages or {}).get(i), "site", None if text is None else len(text)) for i, text in texts.items()]
    table = prepared(spark).createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_documents(spark, str(tmp_path_factory.mktemp("tables")), TEXTS)


def test_exact_duplicates(spark, tables):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), sha(text.encode())) for text, ids in groups.items() for i in ids}
    found = jobs.exact_duplicates(spark, tables).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert set(map(tuple, found.collect())) == expected


def test_near_duplicates(spark, tables):
    classes = brute_force_classes([(i, text) for i, text in TEXTS.items()])
    size = Counter(classes.values())
    expected = {(i, c, size[c], i == c) for i, c in classes.items()}
    found = jobs.near_duplicates(spark, tables).select("doc_id", "class_id", "class_size", "kept")
    assert set(map(tuple, found.collect())) == expected


def test_token_file_documents(spark, tables):
    expected, at = set(), 0
    for i, text in sorted(TEXTS.items()):
        ids = [*library_ids("word_bpe_49k.json", text), 2]
        expected.add((i, at, len(ids), checksum(ids)))
        at += len(ids)
    found = jobs.token_file_documents(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert set(map(tuple, found.collect())) == expected


def test_repeated_passage_cuts(spark, tables):
    data = [(text or "").encode() for text in TEXTS.values()]
    kept = brute_force_cuts(data, 200)
    expected = {(i, len(x), len(x) - len(k), sha(k)) for i, x, k in zip(TEXTS, data, kept)}
    found = jobs.repeated_passage_cuts(spark, tables).collect()
    assert {(x.doc_id, x.n_bytes, x.n_removed, x.kept_sha256) for x in found} == expected
    assert all((x.n_spans > 0) == (x.n_removed > 0) for x in found)


def test_byte_pair_round_trip(spark, tables):
    with open(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = set()
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        expected.add((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode())))
    found = jobs.byte_pair_round_trip(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert set(map(tuple, found.collect())) == expected


def test_packed_documents(spark, tables):
    ids = {i: [*library_ids("byte_bpe_50k.json", text), 0] for i, text in TEXTS.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in jobs.packed_documents(spark, tables).collect():
        assert x.doc_tokens == len(ids[x.doc_id]) and x.ids_crc32 == checksum(ids[x.doc_id][x.start : x.start + x.length])
        pieces[x.doc_id].append((x.start, x.length))
        sequences[x.sequence_id].append((x.offset, x.length))
    for held, total in [(pieces[i], len(x)) for i, x in ids.items()] + [(x, None) for x in sequences.values()]:
        at = 0
        for start, length in sorted(held):
            assert start == at
            at += length
        assert at == total if total else at <= 1024


def test_documents_without_shared_lines(spark, tmp_path):
    texts = {i: f"own {i}\n Shared line \n\nend {i % 2}" for i in range(12)} | {20: "SHARED LINE", 21: None, 22: "end 0\nend 0"}
    folder = write_documents(spark, str(tmp_path), texts)
    expected = set()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "shared line"]
        expected.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode())))
    found = jobs.documents_without_shared_lines(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert set(map(tuple, found.collect())) == expected


def test_document_languages(spark, small_tables):
    rows = {x.doc_id: x for x in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = jobs.document_languages(spark, small_tables).collect()
    assert sorted(x.doc_id for x in found) == sorted(rows)
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 3 == 1) and 0 <= x.score <= 1 for x in found)
    right = [x.lang_pred == rows[x.doc_id].lang for x in found if x.held_out and rows[x.doc_id].lang]
    assert np.mean(right) > 0.9


def test_page_main_texts(spark, tmp_path):
    pages = [(1, "u1", "<nav>Home</nav><article><p>Caf\u00e9  &amp; bar, as it was, all evening long.</p></article>"), (2, "u2", None)]
    prepared(spark).createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    text = "Caf\u00e9 & bar, as it was, all evening long."
    found = jobs.page_main_texts(spark, str(tmp_path)).select("page_id", "url", "text", "n_chars")
    assert set(map(tuple, found.collect())) == {(1, "u1", text, len(text)), (2, "u2", "", 0)}


def test_nearest_vectors(spark, tmp_path):
    held = {i: np.random.default_rng(i).normal(size=4) for i in [0, 100, *range(1, 8)]}
    table = prepared(spark).createDataFrame([(i, x.tolist(), 1) for i, x in held.items()], "vec_id long, embedding array<double>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = []
    for query in (0, 100):
        far = {i: float(np.sqrt(((x - held[query]) ** 2).sum())) for i, x in held.items() if i != query}
        expected += [(query, rank + 1, i, far[i]) for rank, i in enumerate(sorted(far, key=far.get))]
    found = jobs.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_pipeline_keeps_one_of_each_text_when_no_language_is_known(spark, tmp_path):
    texts = {i: " ".join(words(40 + i, 120)) for i in range(12)}
    changed = words(43, 120)
    changed[60] = "changed"
    texts |= {20: texts[1], 21: texts[1], 22: " ".join(changed)}
    found = corpus_pipeline.run(spark, write_documents(spark, str(tmp_path), texts)).collect()
    assert {x.doc_id for x in found} == {*range(12), 21} - {1}
    assert all(x.doc_tokens == len(library_ids("byte_bpe_50k.json", texts[x.doc_id])) + 1 for x in found)


def test_pipeline_drops_texts_in_no_known_language(spark, small_tables, tmp_path):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    texts = {x.doc_id: x.text for x in rows} | {10**6: "12345 !!! 678", 10**6 + 1: None}
    folder = write_documents(spark, str(tmp_path), texts, {x.doc_id: x.lang for x in rows})
    found = {x.doc_id for x in corpus_pipeline.run(spark, folder).collect()}
    classes = brute_force_classes([(x.doc_id, x.text) for x in rows])
    kept = Counter(classes[i] for i in found)
    assert set(kept.values()) == {1}
    assert len(kept) >= 0.98 * len(set(classes.values()))
