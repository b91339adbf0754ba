"""Main text of web pages by line-block distribution.

Markup is stripped so that each block element leaves one line, and the unlinked
text of a few neighbouring lines is summed: where the sum surges, a stretch of
main text begins, and where it dives to nothing, the stretch ends.  On a page
that marks its articles, only the lines of the main one are looked at.  Menus,
adverts and other furniture are left out of the sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table

#: Elements that begin and end a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split())

#: Elements that never hold main text.
FURNITURE = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript
    object script select style svg template textarea title""".split())

#: Words that mark furniture, if the rest of their class, id or role names layout only.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent contentinfo cookie cookies copyright disqus footer gdpr masthead nav
    navbar navigation newsletter popup replies sidebar sponsor sponsored subscribe toolbar
    widget""".split())

#: Words that do so only if nothing else in the whole attribute speaks of content.
VAGUE_MARKS = frozenset("""menu notice notices promo promotion recommended related share sharing
    social teaser teasers""".split())

#: Words that name a place or part of a page.
LAYOUT = frozenset("""area article articles bar block body bottom box button buttons card container
    content form group header inner item items left link links list main page post posts right row
    section site slot text top wrap wrapper""".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose open copy ends when another begins.
SELF_CLOSING = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

#: Lines whose lengths are summed.
SPAN = 3

#: Found in unlinked text, but not in what merely separates links.
WORD = re.compile(r"\w")

#: A tag cut off by the end of the page, and one that is text: bare words follow its name.
CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
BARE_WORDS = re.compile(r"<[a-zA-Z]\w*(?:\s+[\w.,;:!?]+)+\s*\Z")

#: Blocks of running text, and headings.
PROSE = frozenset("blockquote dd figcaption p pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Words from which a line outside such blocks counts as running text.
PROSE_WORDS = 8

#: Copyright lines and cookie notices.
NOTICE = re.compile(r"^\W*(?:©|\(c\)|copyright\b|all rights reserved)|\bcookies?\b.*\b(?:accept|agree|consent"
                    r"|experience|preferences|policy|settings)\b|\b(?:uses?|using|accept) cookies\b", re.I)


def marks_furniture(value: str) -> bool:
    """Whether a class, id or role names furniture: ``ad-slot`` does, ``share-price`` doesn't."""
    names = [set(re.findall(r"[a-z]+", name)) for name in value.lower().split()]
    known = MARKS | VAGUE_MARKS | LAYOUT
    if any(name & MARKS and name <= known for name in names):
        return True
    words = set().union(*names)
    return bool(words & VAGUE_MARKS) and words <= known


class Line(NamedTuple):
    """A line of text, the length that counts in the sums, its block and the articles around it."""

    text: str
    weight: int
    block: str
    articles: tuple[int, ...]


class Lines(HTMLParser):
    """The page as lines of text, each with its weight."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # element, and whether it is furniture
        self.hidden = self.links = self.seen = 0
        self.articles: tuple[int, ...] = ()
        self.words: list[str] = []
        self.unlinked: list[str] = []
        self.lines: list[Line] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        own = " ".join("".join(self.unlinked).split())
        if text:
            block = next((tag for tag, _ in reversed(self.open) if tag in BLOCKS), "")
            if self.articles and block in PROSE:
                own = text  # a linked sentence of an article is no menu
            weight = len(own) if own == text or WORD.search(own) else 0
            self.lines.append(Line(text, weight, block, self.articles))
        self.words, self.unlinked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if self.open and tag in SELF_CLOSING.get(self.open[-1][0], ()):
            self.leave()
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        whole = tag in ("html", "body", "main") or (tag == "article" and not self.articles)
        marked = not whole and any(
            v and marks_furniture(v) for k, v in attrs if k in ("class", "id", "role"))
        furniture = tag in FURNITURE or marked or (tag == "header" and not self.articles)
        self.open.append((tag, furniture))
        self.hidden += furniture
        self.links += tag == "a"
        if tag in ("article", "main"):
            self.seen += 1
            self.articles += (self.seen,)

    def leave(self) -> None:
        tag, furniture = self.open[-1]
        if tag in BLOCKS:
            self.end_line()
        self.open.pop()
        self.hidden -= furniture
        self.links -= tag == "a"
        if tag in ("article", "main"):
            self.articles = self.articles[:-1]

    def handle_endtag(self, tag: str) -> None:
        if any(t == tag for t, _ in self.open):
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()
        elif tag in BLOCKS:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)
            if not self.links:
                self.unlinked.append(data)


def main_stretches(weights: list[int]) -> list[tuple[int, int]]:
    """Line ranges from a surge of the summed weights to their dive.

    Any weight is a surge, so short paragraphs count beside long ones.  A few
    lines without weight inside a range, such as linked headings, belong to it.
    """
    sums = [sum(weights[i:i + SPAN]) for i in range(len(weights))]
    found, begin = [], None
    for i, (weight, s) in enumerate(zip([*weights, 0], [*sums, 0], strict=True)):
        if begin is None and weight:
            begin = i
        elif begin is not None and not s:
            found.append((begin, i))
            begin = None
    return found


def main_article(lines: list[Line]) -> tuple[int, ...]:
    """The article that holds most of the text in articles; none if no single one does.

    An article inside another is the main one if it holds most of the outer
    one's text, so teasers beside it are left out and a list of equals stays whole.
    """
    weights = Counter()
    for line in lines:
        for depth in range(1, len(line.articles) + 1):
            weights[line.articles[:depth]] += len(line.text)
    found, whole = (), sum(n for path, n in weights.items() if len(path) == 1)
    while True:
        inner = [path for path in weights if path[:-1] == found and 2 * weights[path] > whole]
        if not inner:
            return found
        found, whole = inner[0], weights[inner[0]]


def without_edges(stretch: list[Line]) -> list[Line]:
    """``stretch`` from its first to its last heading or running text; nothing without running text.

    Site names, notices and copyright lines stand at the edges of a stretch.
    """
    def running(line: Line) -> bool:
        return not NOTICE.search(line.text) and (
            line.block in PROSE or len(line.text.split()) >= PROSE_WORDS or line.text[-1] in ".!?…。")

    ends = [i for i, line in enumerate(stretch) if running(line) or line.block in HEADINGS]
    return stretch[ends[0]:ends[-1] + 1] if any(map(running, stretch)) else []


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by empty lines; empty if it has none."""
    page = Lines()
    page.feed(CUT_TAG.sub(lambda t: t[0].replace("<", "&lt;") if BARE_WORDS.match(t[0]) else "", html))
    page.close()
    page.end_line()
    article = main_article(page.lines)
    lines = [line for line in page.lines if line.articles[:len(article)] == article]
    stretches = [lines[a:b] for a, b in main_stretches([line.weight for line in lines])]
    if not article:
        stretches = map(without_edges, stretches)
    return "\n\n".join(line.text for stretch in stretches for line in stretch)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page has an empty text.  Repeated rows are extracted each;
    other columns are ignored.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text")
                        ).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
