"""Main text of web pages.

The standard library's parser reports tags and text as it reads a page.
Each block of text (a heading, a paragraph, a list item) is a line with a
text-to-tag ratio: its characters over the tags and links it holds.  Lines of
menus, notices and other page furniture count as 0.  The ratios are smoothed
with a Gaussian kernel and split into a high and a low cluster.  The articles
that hold lines of the high cluster are the content.  Where such lines stand
outside of articles, it reaches from the first high line to the last, and on
both sides up to the next menu.  All text of the content stays.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr br img".split())
FURNITURE = frozenset("head nav footer aside form script style noscript template iframe button select textarea dialog "
                      "menu svg canvas object audio video".split())
SECTIONS = frozenset("html body main article section div".split())
LISTS = frozenset("ul ol dl table".split())
#: Elements that end, if they are open in the same list or table, where another begins.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
         **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"})}
#: Elements that are no furniture, whatever their names.
TEXT = INLINE | frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Whole class names, ids and roles of page furniture.  Names such as has-sidebar, which say how a page is laid out, are none.
PART = (r"(?:[-_](?:area|banner|bar|block|box|buttons?|container|content|form|inner|items?|links?|list|menu|notice|posts?|"
        r"section|slot|unit|widget|wrap(?:per)?|[0-9]+))*")
MARKED = re.compile(
    r"(?:(?:site|main|top|global|primary|secondary)[-_])?(?:nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|aside|ads?|"
    r"adverts?|advertisement|sponsor(?:ed)?|promo|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|"
    r"signup|login|search|share|sharing|social|related|recommended|comments?|replies|respond|disqus|pagination|pager|"
    rf"widget|toolbar|complementary|contentinfo){PART}", re.I)
#: Those of them that hold articles of others.
OTHERS = re.compile(rf"(?:comments?|replies|respond|disqus|related|recommended){PART}", re.I)
#: The same for heads of a site; in an article they hold its heading.
HEAD = re.compile(rf"(?:(?:site|main|top|global)[-_])?(?:header|masthead|banner){PART}", re.I)
SPACE = re.compile(r"\s+")


class Lines(HTMLParser):
    """Lines of a page as (section, text, tags, furniture, links) from the
    parser's events.  Sections are the page's articles, 0 is all around them;
    links are counted in lines that hold little else."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, section, furniture
        self.others: list[int] = []  # open elements with articles of others, by their place in ``open``
        self.count: dict[str, int] = {}
        self.lines: list[tuple[int, str, int, bool, int]] = []
        self.text: list[str] = []
        self.tags = self.sections = self.links = self.linked = 0
        self.link = False

    def end_line(self) -> None:
        if self.text and (text := SPACE.sub(" ", "".join(self.text)).strip()):
            _, section, furniture = self.open[-1]
            self.lines.append((section, text, self.tags, furniture, self.links if 2 * self.linked > len(text) else 0))
        self.text, self.tags, self.links, self.linked = [], 0, 0, 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            self.link = False
            if self.open[-1][0] == "p":
                self.leave("p")
            self.leave_ended(ENDED.get(tag, ()))
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, section, furniture = self.open[-1]
        inside = self.count.get("article") or self.count.get("main")
        marked, others = tag in FURNITURE or tag == "header" and not inside, False
        if not marked and tag not in TEXT:
            names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
            marked = any(map(MARKED.fullmatch, names)) or not inside and any(map(HEAD.fullmatch, names))
            others = any(map(OTHERS.fullmatch, names))
        if tag == "a":
            self.link = True
            self.links += 1
        if marked or tag in SECTIONS or tag in LISTS:
            if tag in ("main", "article") and not inside:
                self.sections += 1
                section = self.sections
                # A wrapper's name says nothing about them, but for comments after the first article.
                furniture = any(self.count.get(t) for t in FURNITURE - {"form"}) or bool(self.others) and self.sections > 1
            if others:
                self.others.append(len(self.open))
            self.open.append((tag, section, furniture or marked))
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        elif tag == "a":
            self.link = False
        self.leave(tag)

    def leave(self, tag: str) -> None:
        if self.count.get(tag):
            self.end_line()
            while True:
                name = self.open.pop()[0]
                self.count[name] -= 1
                if self.others and self.others[-1] == len(self.open):
                    self.others.pop()
                if name == tag:
                    return

    def leave_ended(self, tags: Container[str]) -> None:
        """Leave elements without an end tag, up to the list or section around them."""
        for name in [name for name, _, _ in reversed(self.open)] if tags else ():
            if name in SECTIONS or name in LISTS:
                return
            if name in tags:
                self.leave(name)

    def handle_data(self, data):
        self.text.append(data)
        if self.link:
            self.linked += len(data)


def around(high: list[int], links: list[int]) -> range:
    """All from the first to the last of the places ``high``, and on both sides
    what comes before a menu: two or more links in a row."""
    first, last = high[0], high[-1]
    while first and not (links[first - 1] and sum(links[max(0, first - 2):first]) > 1):
        first -= 1
    while last + 1 < len(links) and not (links[last + 1] and sum(links[last + 1:last + 3]) > 1):
        last += 1
    return range(first, last + 1)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weight


def split_point(values: np.ndarray) -> float:
    """The threshold between two clusters of values (one-dimensional 2-means)."""
    cut = values.mean()
    for _ in range(20):
        low, high = values[values < cut], values[values >= cut]
        if not len(low) or (new := (low.mean() + high.mean()) / 2) == cut:
            break
        cut = new
    return min(cut, values.max())


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Text blocks of the page's content, joined by blank lines; empty where
    there is none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not parser.lines or all(line[3] for line in parser.lines):
        return ""
    ratio = np.array([0.0 if furniture else len(text) / (1 + tags) for _, text, tags, furniture, _ in parser.lines])
    smooth = smoothed(ratio, sigma)
    smooth[ratio == 0] = 0
    cut = split_point(smooth)
    lines = [(*line, value >= cut) for line, value in zip(parser.lines, smooth, strict=True) if not line[3]]
    high = [k for k, line in enumerate(lines) if line[-1]]
    content = {lines[k][0] for k in high}
    region = around(high, [line[4] for line in lines]) if 0 in content else ()
    return "\n\n".join(line[1] for k, line in enumerate(lines) if line[0] and line[0] in content or k in region)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text: the main text of
    each page, an empty text for null or empty pages and for pages of
    furniture only."""

    @F.pandas_udf("string")
    def texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text, na_action=None).astype(object)

    return pages.select("page_id", "url", texts(F.coalesce("html", F.lit(""))).alias("text"))
