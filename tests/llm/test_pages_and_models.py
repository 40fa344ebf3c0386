"""Main texts, archives, languages and nearest neighbours."""

from __future__ import annotations

import gzip
import itertools
import os
import random
import time
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import neighbours
from ledgerline.llm.language import fit_language_centroids, language_of
from ledgerline.llm.page_text import extract_main_text, main_text, minimum_cut
from ledgerline.llm.web_archives import convert_to_warc, parse_arc, payload_digest, read_arc, read_warc
from ledgerline.llm.work import prepared
from tests.llm.texts import SCHEMA, odd_documents

# An invented page with every kind of text that isn't part of the article.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var x="</p><p>no";</script></head><body>
<header><h1>Site name</h1></header><div id="cookie-notice">We use cookies, as all do.</div><nav><ul><li><a href=/>Home</a></ul></nav>
<main><article><header><h1>Real   heading</h1></header><p>First &amp; only<br>paragraph with <b>bold<p>Second &lt;p&gt; &#233;.
<form><p>Your address</p><input></form><div class="ad">Buy this thing today.</div><ul><li>one<li>two</ul></article>
<section class="comments"><p>I liked this article very much, and so did my friends.</p></section></main>
<aside><p>More stories that are long enough to look like text.</p></aside><footer>&copy; 2020</footer>"""


def test_main_text_leaves_out_what_is_not_the_article():
    assert main_text(PAGE) == "Real heading\nFirst & only paragraph with bold\nSecond <p> é.\none\ntwo"
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<script>x") == ""


# An invented article, and the parts around it that don't belong to it.
HEADLINE = "<h1>River wall repaired</h1>"
PARAGRAPHS = """<p>The town has repaired the old wall along the river, which had been leaking since the floods of last spring.</p>
<p>Work took nine weeks.</p><p>Engineers expect the new stones to hold for a century, provided that the drains behind them are cleaned each year.</p>"""
ARTICLE_TEXT = """River wall repaired
The town has repaired the old wall along the river, which had been leaking since the floods of last spring.
Work took nine weeks.
Engineers expect the new stones to hold for a century, provided that the drains behind them are cleaned each year."""
MENU, FOOT = "<nav><a href=/>Home</a></nav>", "<footer>All rights reserved.</footer>"


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=aspnetForm>{MENU}<article>{HEADLINE}{PARAGRAPHS}</article>{FOOT}</form>",
        f"<form id=aspnetForm>{MENU}<div>{HEADLINE}{PARAGRAPHS}</div>{FOOT}</form>",
        f'{MENU}<div class="has-sidebar"><div>{HEADLINE}{PARAGRAPHS}</div></div>{FOOT}',
        f'{MENU}<div class="content-sidebar-wrap"><main>{HEADLINE}{PARAGRAPHS}</main><div class="sidebar"><a href=/>More</a></div></div>{FOOT}',
        f'{MENU}<article class="post category-social">{HEADLINE}{PARAGRAPHS}</article>{FOOT}',
        f'{MENU}<article class="post"><div class="entry-header">{HEADLINE}</div>{PARAGRAPHS}</article>{FOOT}',
        f'{MENU}<header class="entry-header">{HEADLINE}</header><div class="entry-content">{PARAGRAPHS}</div>{FOOT}',
        f'{MENU}<div class="widget"><article>{HEADLINE}{PARAGRAPHS}</article></div>{FOOT}',
    ],
)
def test_an_article_outweighs_the_layout_around_it(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("name", ["comments", "post-comments", "comments-area", "related-posts", "cookie_notice", "ad"])
def test_long_texts_beside_the_article_stay_out(name):
    aside = f'<div class="{name}"><article><p>{"These are other words than those of the article. " * 6}</p></article></div>'
    assert main_text(f"{MENU}<article>{HEADLINE}{PARAGRAPHS}</article>{aside}{FOOT}") == ARTICLE_TEXT


def test_only_an_open_drawing_hides_what_follows():
    assert main_text('<article><p>Before<svg width="1"/> and after.<svg><text>no</text></svg></article>') == "Before and after."


def test_extraction_keeps_every_row_and_its_columns(spark):
    pages = prepared(spark).createDataFrame([(1, PAGE, "a"), (2, None, "b"), (None, "", None), (1, PAGE, "a")], "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text", "main_text"]
    assert sorted(len(x.main_text) for x in found.collect()) == sorted([0, 0, *[len(main_text(PAGE))] * 2])
    assert extract_main_text(pages.limit(0)).count() == 0


OTHER_WORDS = "Here are some other words that stand beside the story and belong to no part of it, " * 2 + "as readers see at once."


@pytest.mark.parametrize("part", [
    f'<div class="sidebar"><p>{OTHER_WORDS}</p></div>', f'<div class="ad"><p>{OTHER_WORDS}</p></div>',
    f'<div class="header">{OTHER_WORDS}</div>', "<form><label>Enter your address to get the letter every week.</label><input></form>",
])
def test_named_parts_and_forms_stay_out_wherever_they_are(part):
    middle = PARAGRAPHS.index("</p>") + 4
    inside = f"<article>{HEADLINE}{PARAGRAPHS[:middle]}{part}{PARAGRAPHS[middle:]}</article>"
    assert main_text(f"{MENU}{inside}{FOOT}") == ARTICLE_TEXT
    assert main_text(f"{MENU}{part}<article>{HEADLINE}{PARAGRAPHS}</article>{part}{FOOT}") == ARTICLE_TEXT


def test_a_page_with_a_very_long_table_takes_seconds():
    cells = "".join(f"<tr><td>cell {i}</td><td>{'several words of a longer cell ' * (i % 5)}</td></tr>" for i in range(25_000))
    begun = time.process_time()
    assert "\n" in main_text(f"<article>{PARAGRAPHS}</article><table>{cells}</table><p>{OTHER_WORDS}</p>")
    assert time.process_time() - begun < 60


def test_minimum_cut_finds_the_cheapest_labels():
    chosen = random.Random(4)
    for _ in range(200):
        n = chosen.randint(1, 7)
        costs = [chosen.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, chosen.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if chosen.random() < 0.6]
        price = lambda labels: sum(max(c, 0) if not x else max(-c, 0) for c, x in zip(costs, labels)) + sum(w for a, b, w in edges if labels[a] != labels[b])
        assert price(minimum_cut(costs, edges)) == pytest.approx(min(map(price, itertools.product([False, True], repeat=n))))


def arc_record(url: str, body: bytes, rank: int | None, version: int) -> bytes:
    head = b"HTTP/1.1 200 OK\r\n" + (b"" if rank is None else f"X-Rank: {rank}\r\n".encode()) + b"\r\n"
    length = len(head) + len(body)
    between = "text/html" if version == 1 else "text/html 200 - - 0 pages.arc"
    return f"{url} 192.0.2.1 20230105112233 {between} {length}\n".encode() + head + body + b"\n"


@pytest.mark.parametrize("version", [1, 2])
def test_broken_places_in_an_archive_cost_no_other_record(version):
    """Archives made up for the test, with stray lines and wrong lengths."""
    bodies = [b"first page", b"second\npage of two lines", b"third"]
    whole = [arc_record(f"http://example.com/{i}", x, i, version) for i, x in enumerate(bodies)]
    described = b"filedesc://t.arc 0.0.0.0 20230101000000 text/plain 4\n%d 0\n\n" % version
    length = len(next(parse_arc(memoryview(described + whole[1])))["block"])
    resized = lambda n: whole[1].replace(b" %d\n" % length, b" %d\n" % n, 1)
    cases = {
        b"".join(whole): ([0, 0, 0], None),
        whole[0] + b"a stray line\n" + whole[1] + whole[2]: ([0, 13, 0], None),
        whole[0] + resized(length + 40) + whole[2]: ([0, 0, 0], None),
        whole[0] + resized(length - 3) + whole[2]: ([0, 0, 4], length - 3),
    }
    for data, (skipped, cut) in cases.items():
        found = list(parse_arc(memoryview(described + data)))
        assert [x["skipped"] for x in found] == skipped
        assert [x["url"] for x in found] == [f"http://example.com/{i}" for i in range(3)]
        blocks = [x["block"].rstrip(b"\n") for x in found]
        assert blocks[0].endswith(bodies[0]) and blocks[2].endswith(bodies[2])
        assert len(blocks[1]) == cut if cut else blocks[1].endswith(bodies[1])


@pytest.mark.parametrize("version", [1, 2])
def test_archives_convert_and_read_back(spark, version):
    folder = tempfile.mkdtemp(prefix="run-")
    bodies = [b"same", b"same", b"", b"", b"WARC/1.0\r\n\r\n\n" * 3, bytes(range(256)), b"x" * 100_000]
    fields = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    file = f"filedesc://t.arc 0.0.0.0 20230101000000 text/plain {len(fields)}\n".encode() + fields + b"\n"
    file += b"".join(arc_record(f"http://example.com/{i}", x, i, version) for i, x in enumerate(bodies))
    with open(os.path.join(folder, "t.arc.gz"), "wb") as out:
        out.write(gzip.compress(file))
    convert_to_warc(read_arc(prepared(spark), folder), f"{folder}/warc", "X-Rank")
    found = {int(x.url.rpartition("/")[2]): x for x in read_warc(spark, f"{folder}/warc").collect()}
    assert len(found) == len(bodies)
    for i, body in enumerate(bodies):
        last = max(j for j, x in enumerate(bodies) if x == body)
        row = found[i]
        assert (row.type, row.payload_digest, row.date) == ("response" if i == last else "revisit", payload_digest(body), "2023-01-05T11:22:33Z")
        assert row.refers_to_id == (None if i == last else found[last].record_id)
        assert row.payload is None if i != last else bytes(row.payload) == body


def test_responses_with_bare_line_feeds_keep_their_bodies(spark, scratch):
    blocks = [f"HTTP/1.0 200 OK\nX-Rank: {i}\n\n{x}".encode() for i, x in enumerate(["one page", "another\r\n\r\npage", "one page"])]
    with open(os.path.join(scratch, "t.arc"), "wb") as out:
        out.write(b"".join(f"http://example.com/{i} 192.0.2.1 19970105112233 text/html {len(x)}\n".encode() + x + b"\n" for i, x in enumerate(blocks)))
    convert_to_warc(read_arc(prepared(spark), scratch), f"{scratch}/warc", "X-Rank")
    found = sorted(read_warc(spark, f"{scratch}/warc").collect(), key=lambda x: x.url)
    assert [x.type for x in found] == ["revisit", "response", "response"]
    assert [x.payload and bytes(x.payload) for x in found] == [None, b"another\r\n\r\npage", b"one page"]
    assert found[0].refers_to_id == found[2].record_id and found[0].http_headers == "HTTP/1.0 200 OK\nX-Rank: 0\n\n"


def test_language_of_held_out_documents(spark, small_tables):
    docs = prepared(spark).read.parquet(f"{small_tables}/documents.parquet")
    held = F.crc32(docs["doc_id"].cast("string")) % 3 == 1
    model = fit_language_centroids(docs, ~held)
    found = docs.where(held).select("lang", "text", language_of(model)("text").alias("p")).collect()
    assert np.mean([x.lang == x.p.lang for x in found]) > 0.95
    odd = spark.createDataFrame([*odd_documents(), (99, "123 !?", None, None, None), (98, "Съешь ещё этих мягких булок", None, None, None)], SCHEMA)
    labels = {x.doc_id: x.p for x in odd.select("doc_id", language_of(model)("text").alias("p")).collect()}
    assert all(labels[i].lang == "und" and labels[i].rejected and labels[i].score == 0 for i in (3, 4, 5, 99))
    assert labels[98].rejected and all(0 <= x.score <= 1 for x in labels.values())
    nothing = fit_language_centroids(docs.limit(0))
    assert {x.p.lang for x in odd.select(language_of(nothing)("text").alias("p")).collect()} == {"und"}


# Invented news in Italian and Polish, which no labelled document is written in.
UNLEARNED = [
    "La città ha riparato il vecchio muro lungo il fiume, che perdeva acqua dalle piene della scorsa primavera. "
    "Gli ingegneri si aspettano che le nuove pietre durino un secolo, purché gli scarichi vengano puliti ogni anno.",
    "Miasto naprawiło stary mur wzdłuż rzeki, który przeciekał od powodzi zeszłej wiosny. Inżynierowie oczekują, że nowe "
    "kamienie wytrzymają sto lat, pod warunkiem że odpływy będą czyszczone każdego roku.",
]


def test_unlearned_languages_in_latin_script_are_rejected(spark, small_tables):
    docs = prepared(spark).read.parquet(f"{small_tables}/documents.parquet")
    held = F.crc32(docs["doc_id"].cast("string")) % 3 == 1
    model = fit_language_centroids(docs, ~held)
    assert docs.where(held & language_of(model)("text")["rejected"]).count() == 0
    texts = spark.createDataFrame([(x,) for x in UNLEARNED], "text string")
    assert texts.where(language_of(model)("text")["rejected"]).count() == len(UNLEARNED)
    french = docs["lang"] == "fr"
    model = fit_language_centroids(docs, ~french)
    found = docs.where(french).select(language_of(model)("text")["rejected"].alias("rejected")).collect()
    assert np.mean([x.rejected for x in found]) > 0.9


def test_neighbours_have_exact_distances_and_high_recall(spark, monkeypatch):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(20, 16))
    vectors = [(i, (centres[i % 20] + random_.normal(size=16) / 3).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(30)]
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [None] + [1.0] * 15), (3300, [float("nan")] * 16), (3400, [1.0, 2.0]), (None, [1.0] * 16)]
    monkeypatch.setattr(neighbours, "PART", 100)
    rows = prepared(spark).createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows["vec_id"] % 100 == 0).collect()
    ids, held = np.array([x[0] for x in vectors]), np.array([x[1] for x in vectors])
    hits = 0
    queries = ids[ids % 100 == 0]
    for query in queries:
        distance = np.sqrt(((held - held[ids == query][0]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        own = sorted((x for x in found if x.query_id == query), key=lambda x: x.rank)
        assert [x.rank for x in own] == list(range(1, 11))
        assert [x.score for x in own] == [distance[ids == x.vec_id][0] for x in own] == sorted(x.score for x in own)
        hits += len({x.vec_id for x in own} & set(ids[best].tolist()))
    assert hits >= 0.9 * 10 * len(queries) and {x.query_id for x in found} == set(queries.tolist())


def test_repeated_rows_hide_no_neighbour(spark):
    random_ = np.random.default_rng(8)
    vectors = random_.normal(size=(60, 8))
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    rows += [(i, (x + 1e-6 * copy).tolist()) for i, x in enumerate(vectors) for copy in (0, 0, 0, 1, 2, 3)]
    table = prepared(spark).createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table["vec_id"] % 20 == 0).collect()
    hits = 0
    for query in (0, 20, 40):
        best = sorted((i for i in range(60) if i != query), key=lambda i: ((vectors[i] - vectors[query]) ** 2).sum())[:10]
        own = [x.vec_id for x in found if x.query_id == query]
        assert len(own) == len(set(own)) == 10
        hits += len(set(own) & set(best))
    assert hits >= 28


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-900.0, 5.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows["vec_id"] % 100 == 0).collect()
    assert [(x.query_id, x.rank, x.vec_id) for x in sorted(found, key=lambda x: x.rank)] == [(0, 1, 2), (0, 2, 1)]
    assert neighbours.nearest_neighbours(rows.limit(0), rows["vec_id"] == 0).count() == 0
