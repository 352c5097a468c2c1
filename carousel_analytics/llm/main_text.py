"""The article of a web page, cut from its surroundings by a minimum cut.

A page is read into blocks of text.  Each block is a node between two terminals, content and
boilerplate.  A small classifier turns what is known of the block into the price of either label:
the elements it stands in, the words of their class and id, the share of its text in links, its
length, and how often the same block stands on other pages of the host.  Neighbouring blocks, and
blocks of one kind under the same parent, are tied by edges that cost something to cut; the more
their surroundings differ, the less.  The cheapest cut gives every block its label: a short line
among paragraphs stays with them, and an advert between them changes nothing.

Most blocks are dearer than all their ties together, so that their label is known without a search.
The flow is only computed for the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import table

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the page's reading text.
SILENT = set("script style noscript template head title svg math iframe object select option button textarea canvas audio video".split())
#: Elements that a page's head can hold; any other one, or text, ends a head that was left open.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: What an ancestor says about a block, in log odds of content.
BY_ELEMENT = {"article": 3.0, "main": 2.5, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0, "header": -3.0}
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|disqus|replies|sidebar|widget\w*|nav\w*|menu\w*|footer|"
    r"site-header|breadcrumbs?|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|share|sharing|social|related|recommend\w*|"
    r"pagination|pager|toolbar|masthead|login|search|skip|copyright|legal|tags?)(?=$|[\s_-])"
)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?=$|[\s_-])")
BOILERPLATE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "form", "alert", "dialog", "menu"}


class Block:
    """One block of text with the elements around it."""

    __slots__ = ("text", "linked", "tag", "parent", "hints")

    def __init__(self, text: str, linked: int, tag: str, parent: int, hints: float):
        self.text, self.linked, self.tag, self.parent, self.hints = text, linked, tag, parent, hints


class Open(NamedTuple):
    """An element that is open, with what its ancestors add up to."""

    tag: str
    hints: float
    block: int  # the number of the innermost block element, itself included
    parent: int  # and of the one around that


class _Reader(HTMLParser):
    """Collects blocks; text in silent elements is skipped, references are decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Open("html", 0.0, 0, 0)]
        self.names = Counter[str]()  # of the open elements
        self.n, self.silent, self.links = 0, 0, 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.open[-1]
            self.blocks.append(Block(text, self.linked, around.tag, around.parent, around.hints))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self.handle_endtag("head")
        if tag in BLOCKS:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if (tag in BLOCKS and self.open[-1].tag == "p") or self.open[-1].tag in CLOSES.get(tag, ()):
            self.names[self.open.pop().tag] -= 1
        said = dict(attrs)
        names = f"{said.get('class') or ''} {said.get('id') or ''}".lower()
        hint = BY_ELEMENT.get(tag, 0.0)
        if (said.get("role") or "").lower() in BOILERPLATE_ROLES or "hidden" in said or said.get("aria-hidden") == "true":
            hint -= 9.0
        if BOILERPLATE.search(names) and tag not in ("body", "html", "article", "main"):
            hint -= 9.0
        elif CONTENT.search(names):
            hint += 1.5
        if tag == "header" and self.names["article"]:
            hint = 0.0
        self.n += 1
        around = self.open[-1]
        inner = (self.n, around.block) if tag in BLOCKS else (around.block, around.parent)
        self.open.append(Open(tag, around.hints + hint, *inner))
        self.names[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if not self.names[tag]:
            return
        while len(self.open) > 1:
            name = self.open.pop().tag
            self.names[name] -= 1
            self.silent -= name in SILENT
            self.links -= name == "a"
            if name == tag:
                break

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def read_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def odds_of_content(block: Block, repeats: float) -> float:
    """Log odds that a block is content; repeats is the share of the host's pages that have it."""
    words = block.text.count(" ") + 1
    odds = block.hints + min(words, 40) / 20 - 0.5
    odds -= 4.0 * min(1.0, block.linked / len(block.text))
    odds -= 2.0 * repeats
    if block.tag in ("h1", "h2", "h3", "p", "blockquote", "pre"):
        odds += 1.0
    return odds


def minimum_cut(prices: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source; a positive price ties a node to it, a negative one to the sink.

    Flow is pushed along shortest paths until none is left.
    """
    n = len(prices)
    source, sink = n, n + 1
    to, room, out = [], [], [[] for _ in range(n + 2)]

    def tie(a: int, b: int, there: float, back: float):
        out[a].append(len(to))
        to.append(b)
        room.append(there)
        out[b].append(len(to))
        to.append(a)
        room.append(back)

    for k, price in enumerate(prices):
        tie(*((source, k) if price > 0 else (k, sink)), abs(price), 0.0)
    for a, b, strength in edges:
        tie(a, b, strength, strength)
    while True:
        came = [-1] * (n + 2)
        came[source], line = -2, deque([source])
        while line and came[sink] == -1:
            a = line.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and came[to[e]] == -1:
                    came[to[e]] = e
                    line.append(to[e])
        if came[sink] == -1:
            return [c != -1 for c in came[:n]]
        path, at = [], sink
        while at != source:
            path.append(came[at])
            at = to[came[at] ^ 1]
        least = min(room[e] for e in path)
        for e in path:
            room[e] -= least
            room[e ^ 1] += least


def labels(prices: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labels of the minimum cut.

    A node whose price is at least the sum of its ties keeps its label in a cheapest cut.  Once it is
    settled, its ties become part of its neighbours' prices, which may settle them in turn.
    """
    prices, ties = list(prices), [{} for _ in prices]
    for a, b, strength in edges:
        ties[a][b] = ties[b][a] = ties[a].get(b, 0.0) + strength
    found: list[bool | None] = [None] * len(prices)
    line = deque(range(len(prices)))
    while line:
        k = line.popleft()
        if found[k] is None and abs(prices[k]) >= sum(ties[k].values()):
            found[k] = prices[k] > 0
            for other, strength in ties[k].items():
                del ties[other][k]
                prices[other] += strength if found[k] else -strength
                line.append(other)
    rest = [k for k, label in enumerate(found) if label is None]
    number = {k: i for i, k in enumerate(rest)}
    left = [(number[a], number[b], strength) for a in rest for b, strength in ties[a].items() if a < b]
    for k, label in zip(rest, minimum_cut([prices[k] for k in rest], left)):
        found[k] = label
    return found


def article(html: str, repeats: dict[int, float]) -> str:
    """The page's content blocks in order, one on each line."""
    blocks = read_blocks(html)
    prices = [odds_of_content(b, repeats.get(block_key(b.text), 0.0)) for b in blocks]
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 0.3 * math.exp(-abs(block.hints - blocks[k - 1].hints) / 2)))
        kind = (block.parent, block.tag, block.hints)
        if kind in last:
            edges.append((last[kind], k, 0.7))
        last[kind] = k
    return "\n".join(b.text for b, keep in zip(blocks, labels(prices, edges)) if keep)


def block_key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _keys(batches):
    for pages in batches:
        keys = [sorted({block_key(b.text) for b in read_blocks(h)}) for h in pages["html"]]
        yield pd.DataFrame({"host": pages["host"], "block": keys}).explode("block").dropna().astype({"block": "int64"})


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """(host, block, share) of the blocks that stand on three pages and a tenth of a host's pages.

    So few blocks reach that share that a host's list stays short, however many pages it has.
    """
    counts = pages.select("host", "html").mapInPandas(_keys, "host string, block long").groupBy("host", "block").count()
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    share = F.col("count") / F.col("pages")
    return counts.filter("count >= 3").join(totals, "host").select("host", "block", share.alias("share")).filter("share >= 0.1")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each page; a null or empty page has an empty text."""
    rows = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.coalesce(F.regexp_extract("url", "^[a-z]+://([^/?#]+)", 1), F.lit("")).alias("host"),
    )
    shared = repeated_blocks(rows).groupBy("host").agg(F.collect_list(F.struct("block", "share")).alias("repeats"))
    rows = rows.join(shared, "host", "left")

    @F.pandas_udf("string")
    def to_text(html: pd.Series, repeats: pd.Series) -> pd.Series:
        known = [{r["block"]: r["share"] for r in x} if x is not None else {} for x in repeats]
        return pd.Series([article(h, k) for h, k in zip(html, known)], dtype=object)

    return rows.select("page_id", "url", to_text("html", "repeats").alias("text"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
