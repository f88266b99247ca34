"""The main text of web pages, from one pass of parser events.

The parser turns a page into lines, one for each block element, and counts the
tags in each.  Lines of running text have much text for few tags.  The ratios
are smoothed over neighbouring lines with a Gaussian, and a threshold parts
them into text and the rest.  The lines above it show where the article is:
the article or main element that holds most of them, else the smallest element
that holds them all.  Everything inside counts, short lines too, except what
the markup names as something else: menus, adverts, notices, forms, comments.
Such names can be wrong, so they don't count for an element that holds most of
the running text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose text is never shown as running text.
OUTSIDE = frozenset("head script style template noscript button select textarea iframe object svg canvas audio video".split())
#: Elements, and whole names in class, id or role, of what isn't the article, unless an article element with most of the text is inside.
APART = frozenset("nav footer aside menu dialog".split())
NAMED_APART = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "footer cookie cookies consent popup modal newsletter subscribe signup login comment comments disqus reply replies respond pagination".split()
)
#: Names that page layouts also give to what surrounds the text: they count unless most of the text is inside; "header" only outside of articles.
NAMED = frozenset("banner sidebar notice notices subscription share sharing social related recommended widget search masthead toolbar".split())
#: Words that name such a part wherever they stand in a compound name, as in "comment-list" or "site-footer".
CLEAR_APART = frozenset("ad ads advert adverts comment comments cookie cookies".split())
CLEAR = frozenset("sidebar footer".split())
#: Compound names with these words describe a page or article that has such a part, as "with-sidebar" does.
STATES = frozenset("with has no without open opened closed free enabled disabled".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset(
    "html body article main section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address hr fieldset details summary center".split()
)
#: Elements whose end tag is often left out: what they close when they start, and what they never reach beyond.
CLOSES = {
    "p": ({"p"}, BLOCKS - {"p"}),
    "li": ({"li"}, {"ul", "ol"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))

#: Lines that smoothing reaches over (standard deviation), and the share of the mean ratio that marks text.
SIGMA, SHARE = 1.0, 0.5


class _Lines(HTMLParser):
    """Collects ``lines``: pieces of text with the element they stand in, tags, and the element that the line ends in.

    Elements are numbered as they start, from 1, and know their ``parent``; 0 stands for the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, True, False)]  # tag, number, shows text, is within an article
        self.parent = [0]
        self.text: list[tuple[int, str]] = []
        self.tags = 0
        self.lines: list[tuple[list[tuple[int, str]], int, int]] = []
        self.marked: dict[int, bool] = {}  # number, whether only an article element inside can lift the mark
        self.compound: set[int] = set()  # those marked for a part of a name alone
        self.articles: dict[int, str] = {}

    def end_line(self):
        if self.text:
            self.lines.append((self.text, self.tags, self.open[-1][1]))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS or tag in OUTSIDE or tag in APART or tag == "form":
            self.end_line()
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag in CLOSES:
            self.close_siblings(*CLOSES[tag])
        _, parent, shown, within = self.open[-1]
        number = len(self.parent)
        self.parent.append(parent)
        shown = shown and tag not in OUTSIDE
        if shown and tag not in ("html", "body", *ARTICLES):
            self.mark(tag, attrs, number, within)
        if shown and tag in ARTICLES:
            self.articles[number] = tag
        self.open.append((tag, number, shown, within or tag in ARTICLES))

    def mark(self, tag, attrs, number, within):
        apart, named, compound = tag in APART, tag == "form" or tag == "header" and not within, False
        for name, value in attrs:
            if name == "hidden":
                apart = True
            # A heading's id repeats its text.
            elif value and (name in ("class", "role") or name == "id" and tag not in HEADINGS):
                names = value.lower().split()
                apart = apart or not NAMED_APART.isdisjoint(names)
                named = named or not NAMED.isdisjoint(names) or "header" in names and not within
                parts = [set(re.split("[-_]+", n)) for n in names]
                parts = set().union(*(words for words in parts if len(words) > 1 and STATES.isdisjoint(words)))
                compound = compound or not CLEAR_APART.isdisjoint(parts)
                named = named or not CLEAR.isdisjoint(parts)
        if apart or named or compound:
            self.marked[number] = apart or compound
        if compound and not apart:
            self.compound.add(number)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS or tag in OUTSIDE or tag in APART or tag == "form":
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in ARTICLES and tag not in ("body", "html"):
                return  # a stray end tag closes nothing beyond the article

    def close_siblings(self, tags, within):
        last = len(self.open)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                last = i
            elif self.open[i][0] in within:
                break
        del self.open[last:]

    def handle_data(self, data):
        if self.open[-1][2]:
            self.text.append((self.open[-1][1], data))

    def inside(self, chosen) -> list[bool]:
        """For every element, whether it is or lies in one of those ``chosen``."""
        found = [False] * len(self.parent)
        for n in range(1, len(found)):
            found[n] = n in chosen or found[self.parent[n]]
        return found

    def held(self, amounts: dict[int, int]) -> list[int]:
        """For every element, the sum of the amounts in it and in what it holds."""
        sums = [amounts.get(n, 0) for n in range(len(self.parent))]
        for n in range(len(sums) - 1, 0, -1):
            sums[self.parent[n]] += sums[n]
        return sums


def _without(parser: _Lines, marked: set[int]) -> list[tuple[str, int, int]]:
    """The lines that have text outside of the elements ``marked``, with that text."""
    lines, apart = [], parser.inside(marked)
    for pieces, tags, element in parser.lines:
        text = " ".join("".join(data for n, data in pieces if not apart[n]).split())
        if text:
            lines.append((text, tags, element))
    return lines


def _running(lines: list[tuple[str, int, int]]) -> dict[int, int]:
    """Characters of running text by the element that their lines end in."""
    amounts: dict[int, int] = {}
    for (text, _, element), good in zip(lines, _text_lines(lines)):
        if good:
            amounts[element] = amounts.get(element, 0) + len(text)
    return amounts


def _outer_articles(parser: _Lines) -> list[int]:
    """For every element, the outermost article element that it is or lies in; else 0."""
    outer = [0] * len(parser.parent)
    for n in range(1, len(outer)):
        outer[n] = outer[parser.parent[n]] or n * (n in parser.articles)
    return outer


def _wrongly_marked(parser: _Lines) -> set[int]:
    """The marked elements that hold most of the running text."""
    lines = _without(parser, set())
    if not lines:
        return set()
    amounts = _running(lines)
    held, every = parser.held(amounts), sum(amounts.values())
    apart = {n for n, alone in parser.marked.items() if alone}
    outside = parser.inside(apart)
    rest = sum(amount for n, amount in amounts.items() if not outside[n])
    # Part of a name alone takes no page all its text.
    soft = parser.marked.keys() - (apart if rest else apart - parser.compound)
    wrong = {n for n in soft if 2 * held[n] > (rest or every)}
    outer, within = _outer_articles(parser), parser.inside(parser.marked)
    if not any(outer[n] and not within[parser.parent[outer[n]]] for n in amounts):
        seen = set()
        for n in parser.articles:
            while 2 * held[n] > every and parser.parent[n] not in seen and n:
                n = parser.parent[n]
                seen.add(n)
        wrong |= seen & parser.marked.keys()
    return wrong


def extract_text(html: str | None) -> str:
    """The article's blocks, one line each; empty for null, empty or textless pages.

    Character references are decoded and white space within a block becomes
    one space.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _without(parser, parser.marked.keys() - _wrongly_marked(parser) if parser.marked else set())
    if not lines:
        return ""
    amounts, outer = _running(lines), _outer_articles(parser)
    weight: dict[int, int] = {}
    for n, amount in amounts.items():
        if outer[n]:
            weight[outer[n]] = weight.get(outer[n], 0) + amount
    if weight:
        region = {n for n in weight if parser.articles[n] == parser.articles[max(weight, key=weight.get)]}
    else:
        held = parser.held(amounts)
        region = {max(n for n in range(len(held)) if held[n] == held[0])}
    kept = parser.inside(region)
    return "\n".join(text for text, _, element in lines if kept[element] or 0 in region)


def _text_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines have, with their neighbours, much text for their tags."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    reach = int(3 * SIGMA)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    around = np.convolve(np.ones(len(ratio)), bell)[reach : reach + len(ratio)]
    smooth = np.convolve(ratio, bell)[reach : reach + len(ratio)] / around
    return smooth >= SHARE * smooth.mean()


@F.pandas_udf(StringType())
def _texts(pages: pd.Series) -> pd.Series:
    return pages.map(extract_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html); an empty table gives no rows."""
    return pages.select("page_id", "url", _texts("html").alias("text"))
