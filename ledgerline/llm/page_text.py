"""Main text of web pages by a minimum cut between content and boilerplate."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import shuffle_partitions

TAGS = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
RAW = {x: re.compile(rf"</{x}\s*>", re.I) for x in ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select")}
VOID = {"hr", "img", "input", "meta", "link", "br", "wbr", "source", "col", "embed", "area", "base", "param", "track"}
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# An open element of the first kind ends where one of the second kind begins.
ENDS_BEFORE = {
    "p": BLOCKS - {"html", "body", "head", "label"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"},
}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")
# Words in class, id and role values that name text beside the article: an article inside such a part isn't the page's own.
ASIDE_NAMES = set(
    "ad ads adv advert advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu nav navbar navigation newsletter notice notification pager pagination promo promoted promotion recommended "
    "related replies reply respond share sharing signup skip sponsor sponsored subscribe subscription".split()
)
# Words that name parts of a layout, which may hold the article too.
LAYOUT_NAMES = {"header", "login", "masthead", "modal", "overlay", "popup", "search", "sidebar", "social", "toolbar", "widget"}
# Words that leave the meaning of the others in a name as it is: "site-footer", "related-posts".
PLAIN_WORDS = set(
    "area article articles bar block body bottom box button buttons entry form icons item items link links list main media post posts "
    "primary section secondary site story stories text title top".split()
)
CONTENT_NAMES = {"article", "articlebody", "content", "entry", "main", "maincontent", "post", "story"}
ASIDE_TAGS = {"nav", "footer", "aside", "menu", "button", "dialog", "option", "label", "legend"}
# Some pages are one form as a whole, so its text speaks for itself. A form inside the article is no part of it.
FORM_TAGS = {"form", "fieldset"}
FIXED, ASIDE, LAYOUT = 6.0, 5.0, 4.5
"""What elements say of their text, by kind. Text and neighbours don't outweigh them, but an article in a layout element does."""
NEXT, SIBLING = 0.5, 0.5
"""Cost of a border between two blocks that follow each other, and more if they have one parent."""


@dataclass
class Block:
    text: str
    parent: int
    cost: float
    """Above 0: what it costs to call the block boilerplate. Below 0: to call it content."""


@lru_cache(1 << 14)
def _named(name: str) -> float:
    """What one class, id or role says as a whole: above 0 content, below 0 boilerplate, 0 nothing."""
    words = set(WORDS.findall(name.lower()))
    aside = words & (ASIDE_NAMES | LAYOUT_NAMES)
    if words & CONTENT_NAMES and aside <= {"header"}:
        return FIXED
    if not aside or words - aside - PLAIN_WORDS:
        return 0.0
    return -ASIDE if aside & ASIDE_NAMES else -LAYOUT


def _purpose(tag: str, attributes: str, inherited: float) -> float:
    """What an element says of its text: above 0 content, below 0 boilerplate."""
    if tag in ASIDE_TAGS:
        return -FIXED
    named = [0.0]
    if attributes and "=" in attributes:
        named += [_named(name) for found in NAMED.findall(attributes) for name in "".join(found).split()]
    content, aside = max(named) > 0, min(named)
    if tag == "header" and inherited <= 0 and not content:
        return -FIXED
    if tag in ("article", "main") and inherited > -ASIDE and (content or aside > -ASIDE):
        return FIXED
    if aside < 0 and tag not in ("body", "html"):
        return inherited if content else min(inherited, aside)
    if content and inherited > -LAYOUT:
        return FIXED
    return -LAYOUT if tag in FORM_TAGS and inherited > 0 else inherited


def page_blocks(page: str) -> list[Block]:
    """The page's visible blocks of text in order, with the cost of either label.

    Handles unclosed, stray and crossed tags as browsers do in the main; text
    in scripts, styles, titles and comments isn't visible.
    """
    blocks: list[Block] = []
    stack = [("", 0, 0.0)]
    elements, texts, links, in_link = 0, [], 0, False

    def close_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            tag, parent, purpose = stack[-1]
            share = min(1.0, links / len(text))
            words = text.count(" ") + 1
            own = min(words, 40) / 20 - 0.6 - 3 * share + (0.5 if text[-1] in ".!?:;\"”»。" else 0)
            own += 0.5 if tag in ("h1", "h2", "h3") else 0
            blocks.append(Block(text, parent, purpose + max(-2.0, min(2.0, own))))
        links = 0

    at = 0
    while True:
        found = TAGS.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            texts.append(text)
            if in_link:
                links += len(text)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
            if found[1]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            elif tag not in VOID:
                while stack[-1][0] in ENDS_BEFORE and tag in ENDS_BEFORE[stack[-1][0]]:
                    stack.pop()
                elements += 1
                stack.append((tag, elements if tag not in ("p", "li") else stack[-1][1], _purpose(tag, found[3], stack[-1][2])))
        elif tag == "a":
            in_link = not found[1]
        elif tag == "br":
            texts.append(" ")
        elif tag in RAW and not found[1] and not (tag == "svg" and found[3].endswith("/")):
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
    close_block()
    return blocks


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes at the least total cost: True where the node stays with the source.

    A positive cost is the capacity from the source, a negative one the
    capacity to the sink. Nodes that outweigh all their edges are settled
    first and pass what they weigh on to their neighbours. The maximum flow
    through the rest is found in rounds, each of which fills all shortest paths.
    """
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    left = [i for i, x in enumerate(label) if x is None]
    if not left:
        return label
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in left} | {source: {}, sink: {}}
    for i in left:
        room[source][i], room[i][source] = max(costs[i], 0.0), 0.0
        room[i][sink], room[sink][i] = max(-costs[i], 0.0), 0.0
    while True:
        level = {source: 0}
        waiting = deque([source])
        while waiting:
            i = waiting.popleft()
            for j, free in room[i].items():
                if free > 1e-12 and j not in level:
                    level[j] = level[i] + 1
                    waiting.append(j)
        if sink not in level:
            for i in left:
                label[i] = i in level
            return label
        untried = {i: list(room[i]) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(n for n, (a, b) in enumerate(steps) if room[a][b] <= 1e-12)
                del path[full + 1 :]
                continue
            ahead = untried[i]
            while ahead and not (room[i][ahead[-1]] > 1e-12 and level.get(ahead[-1]) == level[i] + 1):
                ahead.pop()
            if ahead:
                path.append(ahead[-1])
            else:
                path.pop()
                if path:
                    untried[path[-1]].pop()


def main_text(page: str | None) -> str:
    """The page's main text: one line per block, white space within a block as one space."""
    blocks = page_blocks(page or "")
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    kept = minimum_cut([x.cost for x in blocks], edges)
    return "\n".join(x.text for x, content in zip(blocks, kept) if content)


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with a column main_text in place of the page's markup; one row per input row.

    Each block of text gets a cost for being called content and one for being
    called boilerplate, from the purpose of the elements around it, its length,
    its share of links and its punctuation. Neighbours in page order and in the
    document tree pay for a border between them. The cheapest labelling is a
    minimum cut. Null and empty pages and pages without content give an empty
    text; nothing is cut off, whatever the page's length. A column main_text
    that the table has already is replaced.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], "main_text"])

    others = [x for x in pages.columns if x not in (page, "main_text")]
    row = F.xxhash64(*[x for x, kind in pages.dtypes if "map<" not in kind and x in (page, *others)])
    spread = pages.select(page, *others).repartition(shuffle_partitions(pages.sparkSession), row)
    fields = "".join(f"`{x}` {pages.schema[x].dataType.simpleString()}, " for x in others)
    return spread.mapInArrow(extract, f"{fields}main_text string")
