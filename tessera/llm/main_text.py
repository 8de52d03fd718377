"""The main text of web pages: content regions by text-to-tag ratio.

The parser's events are streamed into lines, one for each block element. A
line's ratio is its characters per tag; the ratios are smoothed with a
Gaussian window, and lines above a threshold form clusters. The cluster mass
selects the content region: the innermost element that holds all clusters,
an ``article`` or ``main`` first. All of the region's own lines are returned,
short ones too. Elements that never hold content (navigation, footers, forms,
adverts, comments, ...) are told by name, role or class and left out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

# Elements without content of their own, wherever they stand.
SKIPPED = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea option label input "
    "iframe object svg canvas dialog menu".split()
)
SILENT = frozenset("script style noscript template title textarea iframe svg".split())
# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTENT = frozenset(["article", "main"])
# Words in class, id or role that mark boilerplate.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|widget|"
    r"footer|header|masthead|comments?|reply|replies|disqus|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|"
    r"search|complementary|contentinfo|pagination|pager|toolbar)(?:$|[\s_-])",
    re.IGNORECASE,
)
_P_ENDS = frozenset("p div article section main ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre hr form nav aside header footer figure address".split())


class Lines(HTMLParser):
    """Collects lines of text with their tags and the path of elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = []  # name, number, in boilerplate, shown
        self.lines: list[tuple[str, int, tuple[int, ...], bool]] = []
        self.names: dict[int, str] = {}
        self.text: list[str] = []
        self.tags = self.count = 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag in _P_ENDS and any(o[0] == "p" for o in self.open[-3:]):
            self.close_element("p")
        if tag == "li" and self.open and self.open[-1][0] == "li":
            self.close_element("li")
        self.count += 1
        self.names[self.count] = tag
        outside = not self.open or not self.open[-1][2]
        marked = tag not in CONTENT and tag != "body" and tag != "html" and any(v and k in ("class", "id", "role") and _MARKS.search(v) for k, v in attrs)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        # A header inside an article carries the article's own headline.
        inner = tag == "header" and any(o[0] in CONTENT for o in self.open)
        self.open.append((tag, self.count, not outside or marked or hidden or tag in SKIPPED and not inner, tag not in SILENT))

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the last open element of this name and what was left open in it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end_line() if tag not in INLINE else None
                del self.open[at:]
                return

    def handle_data(self, data):
        if not self.open or self.open[-1][3]:
            self.text.append(data)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            path = tuple(o[1] for o in self.open if o[0] not in INLINE)
            self.lines.append((text, self.tags, path, bool(self.open) and self.open[-1][2]))
            self.tags = 0


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; the window shrinks at both ends."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    part = slice(reach, reach + len(values))
    return np.convolve(values, weights)[part] / np.convolve(np.ones(len(values)), weights)[part]


def extract(html: str, sigma: float = 1.0) -> str:
    """The page's main text, its blocks joined by one space; empty if there is none."""
    parser = Lines()
    parser.feed(html)
    parser.close()  # hands over text that waited for the end of a reference
    parser.end_line()
    lines = [x for x in parser.lines if not x[3]]
    if not lines:
        return ""
    ratio = smooth(np.array([len(text) / max(1, tags) for text, tags, _, _ in lines]), sigma)
    # The threshold is the spread of the ratios, but never above their mean.
    chosen = ratio >= min(ratio.std(), ratio.mean())
    mass: dict[int, float] = {0: 0.0}
    for (text, _, path, _), content in zip(lines, chosen, strict=True):
        for element in (0, *path):
            mass[element] = mass.get(element, 0.0) + len(text) * bool(content)
    named = [e for e in mass if parser.names.get(e) in CONTENT and mass[e] > 0]
    if named:
        region = max(named, key=lambda e: (mass[e], e))
    else:
        # The innermost element around all content: an article may lie in several blocks side by side.
        region = max((e for e in mass if mass[e] == mass[0] and parser.names.get(e) not in _LEAVES), default=0)
    return " ".join(text for text, _, path, _ in lines if region == 0 or region in path)


_LEAVES = frozenset("p li h1 h2 h3 h4 h5 h6 td th dt dd pre blockquote".split())


def extract_pages(pages: DataFrame, *, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns with text and n_chars (its code points), from the whole html.

    A null or empty page gives an empty text. Repeated rows stay. Needs no shuffle.
    """

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        return column.map(extract)

    rows = pages.select(*keep, main_text(F.coalesce(F.col(html), F.lit(""))).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read(spark, folder, "pages"))
