"""Extract the article of a web page by text density.

Every block element gets a density: characters outside links per block tag in
its subtree.  The subtree whose children's densities add up to the most holds
the article.  The lowest density on the path from the body to that subtree is
the page's threshold; blocks beside the path that reach it belong as well, and so
do neighbours in the same container.  An <article> or <main> is taken whole.

Elements named like page furniture are left out first, unless they hold the
article: a wrapper is often named after the sidebar or search field inside it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read

# No part reads past the next "<" outside quotes or gives back what it has read,
# so unclosed tags take no longer than others.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-z][^\s/<>]*+)((?:"[^"]*+"|'[^']*+'|[^<>"'])*+)>|<[!?][^<>]*+>""", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[^a-z]+")

BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead "
    "tbody tfoot tr td th caption figure figcaption address hr nav aside header footer form fieldset dialog "
    "details summary menu center select button".split())
UNWANTED_TAGS = frozenset("head nav aside footer form dialog menu select button".split())
UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "popup modal newsletter subscribe nav navigation navbar menu breadcrumb breadcrumbs sidebar complementary "
    "footer contentinfo comment comments disqus reply replies related share sharing social search login".split())
# Words that say how furniture is built.  Beside any other word a name is about
# something else: "banner-title" is a title, "social-history" a subject.
PARTS = frozenset(
    "area bar block body box btn button buttons card col column container content count details entry form group head "
    "header icon icons inner item items left link links list main message module outer overlay panel posts right "
    "row section signup slot small space text thread toggle top unit widget wrap wrapper".split())
HOLDERS = frozenset("html body main article".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LIST_EDGES = frozenset("ul ol dl table".split())


def named_unwanted(attributes: str) -> bool:
    """Whether a class, id or role names an element as page furniture."""
    names = [{part for part in NAME_PART.split(name) if part} for m in ATTRIBUTE.finditer(attributes)
             for name in (m[2] or m[3] or m[4] or "").lower().split()]
    return any(parts & UNWANTED_NAMES and parts <= UNWANTED_NAMES | PARTS for parts in names)


class Page:
    """The block elements of a page, in page order, with their own text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.drop, self.named = ["html"], [-1], [False], [False]
        self.chars, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open, self.run, self.in_link = [0], [], False
        self.depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        at = 0
        for m in TOKEN.finditer(source):
            self._text(source[at:m.start()])
            at = m.end()
            if m[3]:
                self._tag(m[3].lower(), bool(m[2]), m[4])
        self._text(source[at:])
        self._flush()
        self._drop_named()

    def _text(self, raw: str) -> None:
        node = self.open[-1]
        if raw and not self.drop[node]:
            text = html.unescape(raw)
            self.run.append(text)
            size = sum(map(len, text.split()))
            self.chars[node] += size
            self.linked[node] += size * self.in_link

    def _flush(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self.texts.append((self.open[-1], text))
        self.run = []

    def _close(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.depths[self.tags[node]].pop()
        del self.open[depth:]

    def _innermost(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element of these tags, or 0."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not end
        elif tag in ("br", "wbr", "img"):
            self.run.append(" " if tag == "br" else "")
        if tag not in BLOCKS:
            return
        self._flush()
        self.in_link = False
        if end:
            if depth := self._innermost([tag]):
                self._close(depth)
            return
        if self.tags[self.open[-1]] == "p":
            self._close(len(self.open) - 1)
        edge = self._innermost(LIST_EDGES) if tag in ENDS else 0
        while (depth := self._innermost(ENDS.get(tag, ()))) > edge:
            above = self.tags[self.open[depth]]
            self._close(depth)
            if tag != "tr" or above == "tr":
                break
        if tag == "body" and self.tags[self.open[-1]] == "head":
            self._close(len(self.open) - 1)
        parent, node = self.open[-1], len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.drop.append(self.drop[parent] or tag in UNWANTED_TAGS or tag == "header" and not self.depths["article"])
        self.named.append(named_unwanted(attributes))
        self.chars.append(0)
        self.linked.append(0)
        if tag != "hr":
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def _drop_named(self) -> None:
        """Drop what is named as furniture, but no element around the largest
        <article> or <main>, nor one with most of the text outside links that
        is left when the furniture inside and after it is gone."""
        own = [chars - linked for chars, linked in zip(self.chars, self.linked)]
        total, left = own[:], sum(own)
        for node in range(len(own) - 1, 0, -1):
            total[self.parents[node]] += total[node]
        # A comment or teaser can be an <article> too, but is named as such.
        around = max((n for n, tag in enumerate(self.tags) if tag in ("article", "main")
                      and not self.drop[n] and not self.named[n]), key=total.__getitem__, default=0)
        holders = set()
        while around >= 0:
            holders.add(around)
            around = self.parents[around]
        for node in range(len(own) - 1, 0, -1):
            if self.named[node] and self.tags[node] not in HOLDERS and node not in holders and 2 * own[node] <= left:
                self.drop[node] = True
                left -= own[node]
            else:
                own[self.parents[node]] += own[node]
        for node in range(1, len(own)):
            if self.drop[self.parents[node]]:
                self.drop[node] = True
            if self.drop[node]:
                self.chars[node] = self.linked[node] = 0

    def main_text(self) -> str:
        """The article's blocks in page order, joined by line ends."""
        count = len(self.tags)
        chars, linked, tags, sums = self.chars[:], self.linked[:], [1] * count, [0.0] * count
        density = [0.0] * count
        for node in range(count - 1, -1, -1):  # children come after their parent
            density[node] = (chars[node] - linked[node]) / tags[node]
            parent = self.parents[node]
            if parent >= 0 and not self.drop[node]:
                chars[parent] += chars[node]
                linked[parent] += linked[node]
                tags[parent] += tags[node]
                sums[parent] += density[node]
        best = max(range(count), key=lambda n: (sums[n], -n))
        path = [best]
        while self.parents[path[-1]] >= 0:
            path.append(self.parents[path[-1]])
        marked = next((i for tag in ("article", "main") for i, n in enumerate(path) if self.tags[n] == tag), 0)
        path = path[marked:]  # an element marked as the article is taken whole
        # Beside an unmarked section, others of the same container need no density
        # of their own, unless they are mostly links.
        container = path[1] if not marked and len(path) > 1 and self.tags[path[1]] not in ("html", "body") else -1
        threshold = min((density[n] for n in path if self.tags[n] != "html"), default=density[0])
        keep, on_path = [False] * count, set(path[1:])
        for node in range(count):
            parent = self.parents[node]
            keep[node] = not self.drop[node] and (
                node == path[0] or parent >= 0 and keep[parent] and parent not in on_path
                or parent in on_path and node not in on_path and (
                    density[node] >= threshold > 0 or parent == container and 2 * linked[node] <= chars[node]))
        return "\n".join(text for node, text in self.texts if keep[node])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page, from the column ``html``.

    Null or empty html, and pages without text, give the empty string.  A
    column named text is replaced; repeated rows and all other columns stay;
    an empty table stays empty."""
    @F.pandas_udf("string")
    def extract(sources: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in sources:
            yield pd.Series([Page(s).main_text() if s else "" for s in batch], dtype=object)

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored page."""
    return extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html")) \
        .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
