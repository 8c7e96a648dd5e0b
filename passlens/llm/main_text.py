"""Main text of web pages by a maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score +1; a tag costs
what pages with marked-up articles teach: next to nothing if such elements
mostly hold or lie in the article, and otherwise as many words as they hold
elsewhere. One linear scan finds the contiguous region with the largest sum,
which is the main text. Menus, adverts and comments are thus left out because
including them doesn't pay, whatever they are called. A region also pays for
the costliest element it starts in, so that a long footer doesn't outweigh a
short article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.tables import read_table

SAMPLE = 2000  # expected number of labelled pages the tag costs are learned from
KINDS = 20_000  # most frequent kinds of elements that get a cost of their own
LEAST = 0.05  # cost of a tag that articles use
UNTAUGHT = 3.25  # cost of every block's tag when no page marks its article
HELD = 0.99  # share of the elements outside articles whose words their tag's cost outweighs

# Elements that hold no text of the page: code, media, controls and what browsers don't show.
NO_TEXT = frozenset("title script style noscript template svg iframe object canvas audio video button select textarea annotation annotation-xml".split())
RAW = frozenset("script style title textarea noscript iframe template".split())  # read up to their end tag, whatever is inside
BESIDE = frozenset(("aside", "nav"))  # by definition no part of the text they stand in
# Elements that stand inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# Parts of a formula: they stand apart, but in a line of text.
FORMULA = frozenset(
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup "
    "munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEXT_ENDS = frozenset("p li dt dd tr td th option".split())  # often left open; the next one ends them
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
_NAMED = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def read_page(page: str) -> Iterator[tuple[str, str, bool]]:
    """The page's tags and texts in order: (tag, its attributes, whether it
    closes), with an empty tag for a text. Elements without text are left
    out."""
    at, skipping, depth = 0, "", 0
    while at < len(page):
        m = _TOKEN.search(page, at)
        if not skipping and (m is None or m.start() > at):
            yield "", page[at : m.start() if m else len(page)], False
        if m is None:
            return
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        closing, alone = bool(m[1]), tag in VOID or m[3].endswith("/")
        if skipping:
            if tag == skipping and not alone:
                depth += -1 if closing else 1
                skipping = skipping if depth else ""
        elif tag not in NO_TEXT:
            yield tag, m[3], closing
        elif not closing and tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not closing and not alone:
            skipping, depth = tag, 1


class Element:
    """An element and its place among the page's tags and words."""

    __slots__ = ("tag", "kinds", "parent", "start", "end", "words")

    def __init__(self, tag: str, kinds: tuple[str, ...], parent: int, start: int, words: int):
        self.tag, self.kinds, self.parent = tag, kinds, parent  # kinds: the tag, and the tag with each of its names
        self.start, self.end, self.words = start, start, words  # until it ends, words counts those before it


class Block(NamedTuple):
    text: str
    words: int
    element: int  # the innermost element it stands in, -1 if none


class Page:
    """A page as blocks of text, its elements in the order they start, and
    its ``tags``: (element, number of blocks before the tag)."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self.tags: list[tuple[int, int]] = []
        self._parts: list[str] = []
        self._open: list[int] = []
        self._times: Counter[str] = Counter()
        self._words = 0
        for tag, text, closing in read_page(page):
            if not tag:
                self._parts.append(text)
                continue
            if tag not in INLINE:
                self._end_block()
            if closing:
                self._close(tag)
            else:
                self._start(tag, text)
        self._end_block()
        while self._open:
            self._pop()
        # The longest article is the page's own; others are teasers or comments.
        marked = [e for e in self.elements if e.tag in ("article", "main")]
        self.article = max(marked, key=lambda e: (e.tag == "article", e.words), default=None)

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        self._parts.clear()
        if text:
            words = text.count(" ") + 1
            self._words += words
            if not any(self._times[tag] for tag in BESIDE):
                self.blocks.append(Block(text, words, self._open[-1] if self._open else -1))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in NEXT_ENDS and self._times[tag]:
            block = next(t for t in (self.elements[i].tag for i in reversed(self._open)) if t not in INLINE)
            if block == tag:
                self._close(tag)
        names = {n for value in _NAMED.findall(attributes) for n in value.strip("\"'").lower().split()} if "=" in attributes else ()
        kinds = (tag, *(f"{tag} {name}" for name in names))
        self.elements.append(Element(tag, kinds, self._open[-1] if self._open else -1, len(self.tags), self._words))
        self._open.append(len(self.elements) - 1)
        self._times[tag] += 1
        self.tags.append((self._open[-1], len(self.blocks)))
        if tag in VOID or attributes.endswith("/"):
            self._pop()

    def _close(self, tag: str) -> None:
        if self._times[tag]:
            while self.elements[self._open[-1]].tag != tag:
                self._pop()
            self.tags.append((self._open[-1], len(self.blocks)))
            self._pop()

    def _pop(self) -> None:
        e = self.elements[self._open.pop()]
        self._times[e.tag] -= 1
        e.end, e.words = len(self.tags), self._words - e.words

    def in_article(self, e: Element) -> bool:
        """Whether an element is the marked article or lies in it."""
        return self.article is not None and self.article.start <= e.start < self.article.end

    def labelled(self) -> Iterator[tuple[str, bool, int]]:
        """(kind, whether it holds or lies in the article, words) of each
        element on a page that marks its article."""
        for e in self.elements if self.article else ():
            inside = self.in_article(e) or e.start <= self.article.start < e.end
            yield from ((kind, inside, e.words) for kind in e.kinds)


def _cost(kinds: tuple[str, ...], costs: Mapping[str, float]) -> float:
    if not costs:
        return LEAST if kinds[0] in INLINE or kinds[0] in FORMULA else UNTAUGHT
    return max((costs[k] for k in kinds[1:] if k in costs), default=costs.get(kinds[0], LEAST))


def main_text(page: str | None, costs: Mapping[str, float]) -> str:
    """Text of the best region: white space inside a block becomes one
    space, and blocks are joined by one. Empty if the page has no text."""
    read = Page(page or "")
    # In a marked article, elements need not prove that they belong there.
    own = [LEAST if read.in_article(e) else _cost(e.kinds, costs) for e in read.elements]
    around = [0.0] * (len(own) + 1)  # the costliest element around each one, itself included; the last stands for none
    for n, e in enumerate(read.elements):
        around[n] = max(own[n], around[e.parent])
    owed = [0.0] * (len(read.blocks) + 1)  # cost of the tags before each block
    for element, block in read.tags:
        owed[block] += own[element]
    score = best = -math.inf
    start, region = 0, (0, 0)
    for n, block in enumerate(read.blocks):
        score -= owed[n]
        if score <= -around[block.element]:
            score, start = -around[block.element], n
        score += block.words
        if score > best:
            best, region = score, (start, n + 1)
    return " ".join(block.text for block in read.blocks[slice(*region)])


def learn_costs(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Cost of each kind of element, from pages whose markup says where the
    article is: all of them or, when there are more, about ``sample`` drawn
    by a hash."""
    labelled = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select("html")
    part = min(1.0, sample / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(part * (1 << 30)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter((kind, inside, 0 if inside else words) for page in frame.html for kind, inside, words in Page(page).labelled())
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "inside", "words", "n"])

    outside = F.when(~F.col("inside"), F.col("n")).otherwise(0)
    totals = (
        drawn.mapInPandas(count, "kind string, inside boolean, words long, n long")
        .groupBy("kind").agg(F.sum(outside).alias("outside"), F.sum("n").alias("n"), F.percentile(F.when(~F.col("inside"), F.col("words")), HELD, F.col("n")).alias("held"))
        .orderBy(F.col("n").desc(), "kind").limit(KINDS).collect()
    )
    # From -1, always in or around the article, to 1, never.
    lean = lambda r: (2 * r["outside"] - r["n"]) / r["n"]
    return {r["kind"]: max(LEAST, lean(r) * ((r["held"] or 0) + 1)) for r in totals}


def extract_main_text(pages: DataFrame, costs: Mapping[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of
    every row. A missing or empty page has an empty text; markup that is not
    closed ends with the page."""
    costs = learn_costs(pages) if costs is None else costs

    @F.pandas_udf("string")
    def extracted(found: pd.Series) -> pd.Series:
        return found.map(lambda page: main_text(page, costs))

    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
