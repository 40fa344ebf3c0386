"""Token files, byte-level BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import token_files
from ledgerline.llm.byte_bpe import BytePairs, decode_byte_pairs, encode_byte_pairs
from ledgerline.llm.jobs import SPLIT_PATTERN, tokenizer_file
from ledgerline.llm.packing import hilbert_key, pack_sequences
from ledgerline.llm.tokens import file_encoder
from ledgerline.llm.textarrays import utf8_bytes
from ledgerline.llm.work import prepared
from tests.llm.texts import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def docs(spark):
    return prepared(spark).createDataFrame(odd_documents(), SCHEMA)


def library_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aé \n\t  ß'1!́日", max_size=30), min_size=1, max_size=5))
def test_word_chunks_encode_as_the_whole_text(texts):
    import pyarrow as pa

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        ids, starts = file_encoder(tokenizer_file(name)).encode(*utf8_bytes(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == [library_ids(name, x) for x in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_codes_are_a_full_prefix_code_within_the_limit(counts):
    lengths = token_files.code_lengths(np.array(counts), longest=8)
    used = lengths[lengths > 0].astype(float)
    assert (lengths > 0).tolist() == [x > 0 for x in counts] and lengths.max(initial=0) <= 8
    assert len(used) < 2 or (2.0**-used).sum() == 1


def test_token_files_round_trip(spark, docs):
    path = f"{tempfile.mkdtemp(prefix='run-')}/files"
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda x: x.start)
    ids = [x.doc_id for x in found]
    assert ids == sorted(ids, key=lambda x: (x is not None, x)) and len(ids) == len(odd_documents())
    at, texts = 0, defaultdict(list)
    for row in found:
        assert row.start == at
        at += len(row.ids) // 4
        texts[row.doc_id].append(np.frombuffer(row.ids, "<u4").tolist())
    for doc_id, text, *_ in odd_documents():
        assert [*library_ids("word_bpe_49k.json", text), 2] in texts[doc_id]


def test_token_files_of_an_empty_table(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/files"
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_byte_pairs_match_the_library_and_decode(docs, spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    long = [(50, "ab" * 300 + "a", None, None, None), (51, "qwxz" * 120, None, None, None), (52, " " * 700, None, None, None)]
    rows = odd_documents() + long
    encoded = encode_byte_pairs(docs.union(spark.createDataFrame(long, SCHEMA)), path, SPLIT_PATTERN)
    found = decode_byte_pairs(encoded, path, SPLIT_PATTERN).collect()
    expected = Counter((i, tuple(library.encode_ordinary(text or "")), (text or "").encode()) for i, text, *_ in rows)
    assert Counter((x.doc_id, tuple(np.frombuffer(x.ids, "<u4").tolist()), bytes(x.decoded)) for x in found) == expected


def test_words_of_any_length_match_the_library():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        held = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, held.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = random.Random(4)
    texts = ["".join(letters.choice(x) for _ in range(n)) for x in ("ACGT", "ab", "日本é", "etaoin") for n in (150, 161, 700, 9000)]
    texts += ["a" * 3000 + "bcd" * 200 + "a" * 777, "ab" * 900 + "q" + "ab" * 400, " " * 2000, "=" * 1500 + "-" * 999]
    assert BytePairs(path, SPLIT_PATTERN, held).encode_many(texts) == [library.encode_ordinary(x) for x in texts]


def test_hilbert_curve_visits_every_cell_in_single_steps():
    grid = np.array(np.meshgrid(*[range(4)] * 4)).reshape(4, -1).T
    key = hilbert_key(grid, 2)
    path = grid[np.argsort(key)]
    assert sorted(key) == list(range(256)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_holds_every_token_once_without_padding(spark, docs):
    pieces = pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, length=64).collect()
    unique = [x for x in odd_documents() if x != odd_documents()[7]]
    for doc_id, text, *_ in unique:
        own = sorted((x for x in pieces if x.doc_id == doc_id), key=lambda x: x.start)
        ids = [i for x in own for i in np.frombuffer(x.ids, "<u4").tolist()]
        assert ids == [*library_ids("byte_bpe_50k.json", text), 0] and {x.doc_tokens for x in own} == {len(ids)}
    sequences = defaultdict(list)
    for x in pieces:
        sequences[x.sequence_id].append((x.offset, x.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at and length > 0
            at += length
        assert at <= 64 and at & (at - 1) == 0
    assert pack_sequences(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json"), end_id=0).count() == 0
