"""Main text of web pages by two passes of block rules.

A page is read as blocks of text. The first pass decides blocks by length, link density and
stop-word density; inside an article or main region all text stays but what furniture there holds. The
second gives every ambiguous block, mostly short ones, the label of its
nearest decided neighbour; where an article or a menu, header, footer, sidebar or form begins and
ends counts as a decided neighbour, so a short line belongs to the region it stands in.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.quality import STOP_WORDS
from claimflow.llm.texts import read

SKIPPED = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "canvas", "select", "textarea", "button"}
BOILERPLATE = {"nav", "footer", "aside", "form", "dialog", "menu"}
CONTENT = {"article", "main"}
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Open blocks that a start tag ends, as their own end tags may be left out; any other block ends a p.
ENDED = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"},
         "tr": {"p", "td", "th", "tr"}} | dict.fromkeys(("thead", "tbody", "tfoot"), {"p", "td", "th", "tr", "thead", "tbody", "tfoot"})
IN_HEAD = SKIPPED - {"iframe", "object", "svg", "canvas", "select", "textarea", "button"} | {"base", "link", "meta"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Class, id or role words of page furniture.
FURNITURE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
                       r"sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|replies|disqus|related|"
                       r"share|sharing|social|widget|login|signup|search|complementary|contentinfo)(?:$|[\s_-])", re.IGNORECASE)

LONG, LINKED, STOPPED = 70, 0.5, 0.15  # characters of a long block, link share of a bad one, stop-word share of a good one
LISTED = 0.05  # stop-word share of the long blocks of a page in one of the languages that stop words are listed for
_STOPS = frozenset(STOP_WORDS + [w.capitalize() for w in STOP_WORDS])


@dataclass
class Region:
    """A stretch of the page; ``good`` is None where the markup doesn't tell."""

    tag: str
    good: bool | None


@dataclass
class Block:
    good: bool | None
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


class PageReader(HTMLParser):
    """Splits a page into blocks; tags may be unclosed, wrongly nested or cut off."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Region] = []
        self.count = Counter()  # open blocks by tag
        self.within = Counter()  # blocks opened inside the skipped element
        self.head = False
        self.blocks: list[Block] = []
        self.skipped, self.links, self.fresh = "", 0, True

    def region(self) -> bool | None:
        return self.open[-1].good if self.open else None

    def handle_starttag(self, tag, attrs):
        if self.head and (tag == "body" or not self.skipped and tag not in IN_HEAD):
            self.head, self.skipped = False, ""
        if self.skipped:
            self.within[tag] += tag in BLOCKS
            return
        if tag == "head":
            self.head = True
        if tag in SKIPPED:
            self.skipped = tag
            self.within.clear()
            return
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self.fresh = True
            while self.open and self.open[-1].tag in ENDED.get(tag, {"p"}):
                self.close_block()
            if tag not in VOID:
                self.open.append(Region(tag, self.judge(tag, attrs)))
                self.count[tag] += 1

    def close_block(self) -> str:
        tag = self.open.pop().tag
        self.count[tag] -= 1
        return tag

    def judge(self, tag: str, attrs) -> bool | None:
        """What the markup says of a region: furniture stays so inside, content until furniture begins."""
        around = self.region()
        named = any(k in ("class", "id", "role") and v and FURNITURE.search(v) for k, v in attrs)
        if around is False or tag in BOILERPLATE or (tag == "header" and not around):
            return False
        if tag in CONTENT:
            return True
        return False if named else around

    def handle_endtag(self, tag):
        if tag == "head" and self.head:
            self.head, self.skipped = False, ""
        if self.skipped:
            around = not self.within[tag] and self.count[tag] > 0
            self.within[tag] -= self.within[tag] > 0
            if tag == self.skipped or around:
                self.skipped = ""
            if not around:
                return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.fresh = True
            if self.count[tag]:
                while self.close_block() != tag:
                    pass

    def handle_data(self, data):
        if self.skipped or self.head and not data.strip():
            return
        self.head = False
        if self.fresh:
            self.blocks.append(Block(self.region()))
            self.fresh = False
        self.blocks[-1].pieces.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)


def stop_words(words: list[str]) -> int:
    return sum(map(_STOPS.__contains__, words))


def has_listed_language(blocks: list[tuple]) -> bool:
    """Whether stop words can tell anything on this page; where they can't, length and links decide."""
    long = [words for words, text, linked, _ in blocks if len(text) >= LONG and linked <= LINKED * len(text)]
    return sum(map(stop_words, long)) >= LISTED * sum(map(len, long))


def first_pass(words: list[str], text: str, linked: int, region: bool | None, listed: bool = True) -> bool | None:
    """Decide one block, or leave it ambiguous (None)."""
    if region:
        return True
    if linked > LINKED * len(text):
        return False
    if len(text) < LONG:
        return None
    enough = not listed or stop_words(words) >= STOPPED * len(words)
    return True if enough and region is not False else None


def second_pass(labels: list[bool | None], regions: list[bool | None]) -> list[bool]:
    """Give ambiguous blocks the label of the nearest decided one; on a tie the earlier one's. The
    search stops at the edge of the block's region, which counts as decided if the markup tells."""
    def reach(order: range) -> dict[int, tuple[int, bool]]:
        found, last, at = {}, None, 0
        for distance, i in enumerate(order):
            if distance == 0 or regions[i] is not regions[order[distance - 1]]:
                last, at = regions[i], distance - 1
            if labels[i] is not None:
                last, at = labels[i], distance
            found[i] = (distance - at if last is not None else len(order) + 1, bool(last))
        return found

    before, after = reach(range(len(labels))), reach(range(len(labels) - 1, -1, -1))
    out = []
    for i, label in enumerate(labels):
        (near, a), (far, b) = before[i], after[i]
        out.append(label if label is not None else a if near <= far else b)
    return out


def main_text(html: str | None) -> str:
    """The main text of one page: its good blocks in page order, with an empty line between them."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks = [("".join(b.pieces).split(), b.linked, b.good) for b in reader.blocks]
    blocks = [(words, " ".join(words), linked, region) for words, linked, region in blocks if words]
    listed = has_listed_language(blocks)
    good = second_pass([first_pass(*b, listed) for b in blocks], [b[3] for b in blocks])
    return "\n\n".join(text for (_, text, _, _), keep in zip(blocks, good) if keep)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of ``html`` (null or without main text: empty), in place
    of the html column and of any column named text. Each row stands alone, so repeated pages repeat."""
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn("text", texts(F.col(html))).drop(*({html} - {"text"}))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
