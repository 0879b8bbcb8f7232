"""Main text of web pages, chosen block by block with a small decision tree.

A page is read as flat blocks of text between block-level tags. Each block is described by
its word count and link density, those of the blocks before and after it, and whether it
stands inside an article, beside the page's article, or inside a part whose tag or class names
something else (menu, footer, advert, comments). A name on an article, or on what encloses one, only counts once
other main text came before it, as layout classes often name parts that a page merely has.
A decision tree trained on a small labelled table keeps or drops each block.

Null, empty and text-free pages give an empty text. Broken markup is read as far as it goes:
open tags end with the page. Pages of any length are read whole. Repeated pages give equal
texts; further columns are carried along.
"""

from __future__ import annotations

import html as references
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import read_table
from sitefeatures.llm.labelled_blocks import PAGES

HIDDEN = "script|style|noscript|template|svg|iframe|title|textarea|select|button"
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*"""
# Hidden elements go with all they hold; of these only an svg can close itself.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])(?:(?<=<svg){ATTRIBUTES}/>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("nav header footer aside form main article section div ul ol dl table figure "
                 "details dialog".split())
ASIDE_TAGS = {"nav", "header", "footer", "aside", "dialog"}
ARTICLE_TAGS = {"article", "main"}
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ASIDE_NAMES = set("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies discussion disqus footer form gdpr login menu modal nav navbar navigation "
                  "newsletter notice pagination popup promo related replies respond responses search share "
                  "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Parts of a class that say what an element has or is filed under, not what it is.
TRAIT = re.compile(r"(?:^|(?<=[-_]))(?:has|with|without|no|category|tag)[-_].*|.*[-_](?:open|closed)$")
LEAD_WORDS = 20  # words of main text before a name on an article or its wrapper counts
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "in_article", "in_aside", "beside_article")


@dataclass
class Block:
    text: str
    words: int
    links: float
    in_article: bool
    in_aside: bool
    beside_article: bool = False


@dataclass
class Container:
    """An element around blocks; ``surely_aside`` still holds if an article stands inside."""

    tag: str
    around: Container | None
    in_article: bool
    aside: bool
    surely_aside: bool
    holds_article: bool = False


@dataclass
class Reader:
    """Collects the text blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    places: list[Container | None] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)
    open: list[Container] = field(default_factory=list)
    lead: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False

    def text(self, raw: str) -> None:
        if raw:
            shown = references.unescape(raw) if "&" in raw else raw
            self.parts.append(shown)
            if self.in_link:
                self.linked += len(shown.split())

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            place = self.open[-1] if self.open else None
            in_article = place is not None and place.in_article
            if in_article and self.lead < LEAD_WORDS and not any(c.aside for c in self.open):
                self.lead += len(words)
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, self.linked / len(words)),
                                     in_article, False))
            self.places.append(place)
        self.parts, self.linked = [], 0

    def enter(self, tag: str, attributes: str) -> None:
        names = [TRAIT.sub("", name) for m in NAMED.finditer(attributes)
                 for name in "".join(filter(None, m.groups())).lower().split()]
        words = {tag, *(w for name in names for w in re.split(r"[^a-z]+", name))}
        around = self.open[-1] if self.open else None
        article = tag in ARTICLE_TAGS
        # An article's own classes also list its topics, so there only a whole class counts.
        named = not ASIDE_NAMES.isdisjoint(names if article else words)
        surely = tag in ASIDE_TAGS or named and self.lead >= LEAD_WORDS
        place = Container(tag, around, article or around is not None and around.in_article,
                          surely or named, surely)
        self.open.append(place)
        self.containers.append(place)
        while article and place is not None and not place.holds_article:
            place.holds_article, place.aside = True, place.surely_aside
            place = place.around

    def finish(self) -> list[Block]:
        """The blocks, now that it is known which elements hold an article."""
        self.end_block()
        for c in self.containers:
            c.aside = c.aside or c.around is not None and c.around.aside
        for block, place in zip(self.blocks, self.places):
            block.in_aside = place is not None and place.aside
            block.beside_article = not block.in_article and self.lead >= LEAD_WORDS
        return self.blocks

    def tag(self, name: str, closes: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not closes
        if name == "br":
            self.parts.append(" ")
        elif name not in INLINE:
            self.end_block()
            self.in_link = False
        if name in CONTAINERS:
            if not closes:
                self.enter(name, attributes)
            elif any(c.tag == name for c in self.open):
                while self.open.pop().tag != name:
                    pass


def read_blocks(page: str) -> list[Block]:
    reader, at = Reader(), 0
    for m in MARKUP.finditer(page):
        reader.text(page[at:m.start()])
        at = m.end()
        if m[3]:
            reader.tag(m[3].lower(), bool(m[2]), m[4])
        elif m[1]:
            reader.parts.append(" ")
    reader.text(page[at:])
    return reader.finish()


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block; missing neighbours count as empty."""
    own = np.array([(b.words, b.links) for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.in_article, b.in_aside, b.beside_article) for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, padded[:-2], padded[2:], place])


@dataclass
class Tree:
    """Rows with ``feature <= limit`` go to ``low``, others to ``high``; leaves hold a verdict."""

    keep: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def verdicts(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.keep)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.low.verdicts(rows[low]), self.high.verdicts(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Split where the Gini impurity falls most, until a node is pure or ``depth`` is used up."""
    leaf = Tree(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    best = None
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(side.size * side.mean() * (1 - side.mean())
                           for side in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:
        return leaf
    _, feature, limit, low = best
    return Tree(leaf.keep, feature, float(limit), grow(rows[low], labels[low], depth - 1),
                grow(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def default_tree() -> Tree:
    """The tree grown from the labelled pages."""
    rows = np.vstack([describe(read_blocks("".join(markup for markup, _ in page))) for page in PAGES])
    return grow(rows, np.array([label for page in PAGES for _, label in page], float))


def main_text(page: str | None, tree: Tree) -> str:
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    return " ".join(b.text for b, keep in zip(blocks, tree.verdicts(describe(blocks))) if keep)


def extract(page: Column, tree: Tree | None = None) -> Column:
    """The main text of a column of pages."""
    chosen = tree or default_tree()

    @F.pandas_udf("string")
    def article(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, chosen) for p in pages], dtype=object)
    return article(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
