"""The main text of web pages, by two passes of block rules.

A page is cut into blocks of text. The first pass decides a block from its
markup, its share of link text, its length and its density of stop words.
Short blocks say too little for that: the second pass gives each the label of
the nearest decided block. Inside an article element only markup speaks against
a block: a paragraph of links there is still part of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option
    p pre section summary table tbody tfoot thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never read as part of the page's main text.
SKIPPED_TAGS = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script
    select style svg template textarea title""".split())
#: Names in class, id or role that mark page furniture or reader comments.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup
    promo promoted related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split())
#: Parts that a name may have besides, as in ``site-footer`` or ``comment-list``. Any other part,
#: as in ``share-price``, makes it a name for something else.
FURNITURE_PARTS = FURNITURE | frozenset("""area articles banner bar block body bottom box buttons container
    content form global group header inner item items left lg links list main md media mobile module outer page
    panel posts primary reader right section secondary signup site sm stories thread top user users wrap wrapper
    xs""".split())
STOP_WORDS = frozenset("""a an and are as at be by for from has in is it not of on or that the this to was
    were with au aux dans de des du elle en est et il la le les mais ne par pas pour que qui se sur un une
    aber auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu al como con del el
    las los no o para por su una y""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

LONG_BLOCK = 80
MAX_LINK_SHARE = 0.4
MIN_STOP_SHARE = 0.2
GOOD, BAD, UNDECIDED = 1, 0, -1


def is_furniture(names: str) -> bool:
    """Whether one of the names in a class, id or role attribute stands for page furniture."""
    for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split():
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        if not FURNITURE.isdisjoint(parts) and FURNITURE_PARTS.issuperset(parts):
            return True
    return False


@dataclass
class Block:
    region: int  # number of the article it lies in, 0 outside
    skipped: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    """Collects the blocks of a page, whatever tags are left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, region
        self.blocks: list[Block] = []
        self.regions = 0
        self.counts: Counter[str] = Counter()  # open tags by name
        self.fresh = True

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def _close(self, index: int) -> None:
        self.counts.subtract(tag for tag, _, _ in self.open[index:])
        del self.open[index:]

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item the one before it."""
        for index in range(len(self.open) - 1, -1, -1):
            name = self.open[index][0]
            if name == "p" or name == tag and tag in ("li", "dt", "dd", "tr", "option"):
                self._close(index)
                return
            if name in BLOCK_TAGS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
            self.fresh = True
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        skipped, region = self._state()
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        furniture = tag not in ("html", "body", "main") and is_furniture(marks)
        if tag in ("article", "main") and not skipped and not furniture and not region:
            self.regions += 1
            region = self.regions
        skipped = skipped or furniture or tag in SKIPPED_TAGS or tag == "header" and not region
        self.open.append((tag, skipped, region))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.fresh = True
        if self.counts[tag]:
            self._close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if self.fresh:
            if not data.strip():
                return
            skipped, region = self._state()
            self.blocks.append(Block(region, skipped))
            self.fresh = False
        elif self._state()[0] != self.blocks[-1].skipped:  # an inline element that is skipped, or its end
            if self._state()[0]:
                return
            self.blocks.append(Block(self._state()[1], False))
        self.blocks[-1].parts.append(data)
        self.link_count(data)

    def link_count(self, data: str) -> None:
        if self.counts["a"]:
            self.blocks[-1].link_chars += len(data)


def _first_pass(block: Block) -> int:
    if block.skipped:
        return BAD
    if block.region:
        return GOOD
    if block.link_chars > MAX_LINK_SHARE * len(block.text):
        return BAD
    if len(block.text) < LONG_BLOCK:
        return UNDECIDED
    words = [word.strip(".,;:!?\"'()").lower() for word in block.text.split(" ")]
    stops = sum(word in STOP_WORDS for word in words)
    return GOOD if stops >= MIN_STOP_SHARE * len(words) else BAD


def _second_pass(blocks: list[Block], labels: list[int]) -> list[int]:
    """Give undecided blocks, all outside articles, the label of the nearest decided one there.

    A tie, or no neighbour at all, makes a block bad.
    """
    final = list(labels)
    outside = [i for i, block in enumerate(blocks) if not block.region]
    nearest: dict[int, list[tuple[float, int]]] = {i: [] for i in outside if labels[i] == UNDECIDED}
    for order in (outside, outside[::-1]):
        seen = None
        for i in order:
            if labels[i] != UNDECIDED:
                seen = i
            elif seen is not None:
                nearest[i].append((abs(i - seen), labels[seen]))
    for i, found in nearest.items():
        final[i] = min(found, default=(0, BAD))[1]
    return final


def extract_main_text(html: str) -> str:
    """The main text of one page, one block per line."""
    parser = _Blocks()
    # A comment without an end would be searched for again and again.
    opened = html.find("<!--", html.rfind("-->") + 1)
    parser.feed(html if opened < 0 else html[:opened])
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [block for block in parser.blocks if block.text]
    labels = _second_pass(blocks, [_first_pass(block) for block in blocks])
    return "\n".join(block.text for block, label in zip(blocks, labels, strict=True) if label == GOOD)


def main_text(html: Column) -> Column:
    """The main text of whole pages; a missing or empty page has an empty one."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(extract_main_text)

    return extract(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, replacing columns of these names."""
    return pages.withColumn("text", main_text(F.col(html_col))).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts_at(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", "n_chars")
