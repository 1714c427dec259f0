"""The main text of web pages, from the ratios of text and punctuation to tag paths.

A page is cut into blocks of text.  Blocks with the same path of tags and classes
from the root share two ratios: characters and punctuation marks per block.  Both
are smoothed in page order and fused, and paths that reach a share of what the
page's typical character has are content.  The innermost section that holds
nearly all content is the article; its headings and short blocks come with it.

Elements that are never part of an article by their tag or by a class or role of
that name (menus, footers, adverts, reader comments and the like) are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag with its attributes, in which quoted values may hold ">"; or the start of a comment or declaration.
TAG = re.compile(r"""<(?:(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>"""
                 r"""|(?P<comment>!--)|[!?/])""")
TAG_START = re.compile(r"<[a-zA-Z/!?]")
LABELS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Tags that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Content of these is not markup.
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "xmp", "iframe")}
LEFT_OUT = frozenset("aside button canvas dialog footer form head iframe map menu nav noscript object option script select "
                     "style svg template textarea title".split())
ARTICLES = frozenset(["article", "main"])
SECTIONS = frozenset("article body div html main section table tbody td tr".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# An open element that ends where one of the given tags starts.
ENDED_BY = {"head": {"body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Classes, ids and roles of elements that are not part of an article.
NOISE = re.compile(
    r"(?:^|[-_])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotion|related|replies|"
    r"search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[-_0-9])|^(?:page-|site-)?header$", re.IGNORECASE)
# Names such as "no-sidebar" describe the page around them.
ABOUT_PAGE = re.compile(r"^(?:has|is|no|with|without)-", re.IGNORECASE)
PUNCTUATION = ".,;:!?…。、，；：！？"

# Content paths have at least this share of the typical character's fused ratio.
CONTENT_SHARE = 0.2
# The article holds at least this share of all content characters.
ARTICLE_SHARE = 0.85


# Elements that readers do not see.
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=/])|display:\s*none", re.IGNORECASE)


class Element(NamedTuple):
    """An open or closed element; ``path`` numbers its path of tags and classes, ``parent`` its place in the page."""

    name: str
    path: int
    parent: int
    left_out: bool
    in_article: bool


class Block(NamedTuple):
    element: int
    text: str
    linked: int


def _is_noise(name: str, attrs: str, labels: list[str], in_article: bool) -> bool:
    if name in LEFT_OUT or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or not attrs:
        return False
    return bool(HIDDEN.search(attrs)) or any(NOISE.search(label) and not ABOUT_PAGE.match(label) for label in labels)


class PageReader:
    """The elements of a page in the order in which they open, and the texts between block tags.

    Texts in elements that are left out are dropped.  Each character is read a fixed
    number of times, also in pages with broken markup.
    """

    def __init__(self, page: str):
        self.elements = [Element("", 0, -1, False, False)]
        self.blocks: list[Block] = []
        self._stack, self._open = [0], Counter()
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._read(page)
        self._end_block()

    def _read(self, page: str) -> None:
        at = 0
        while at < len(page):
            start = TAG_START.search(page, at)
            self._add(page[at : start.start() if start else None])
            tag = start and TAG.match(page, start.start())
            if not tag:  # no more tags, or cut off inside one
                return
            at, name = tag.end(), (tag["name"] or "").lower()
            if not name:
                mark = "-->" if tag["comment"] else ">"
                at = page.find(mark, at) + len(mark)
                if at < len(mark):
                    return
            elif name in INLINE:
                self._inline(name, bool(tag["close"]))
            elif tag["close"]:
                self._close(name)
            else:
                self._start(name, tag["attrs"])
                if name in RAW:
                    end = RAW[name].search(page, at)
                    if end is None:
                        return
                    at = end.start()

    def _add(self, text: str) -> None:
        if text and not self.elements[self._stack[-1]].left_out:
            self._parts.append(text)
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split()) if self._parts else ""
        if text:
            self.blocks.append(Block(self._stack[-1], text, self._linked))
        self._parts, self._linked = [], 0

    def _pop(self) -> None:
        self._open[self.elements[self._stack.pop()].name] -= 1

    def _inline(self, name: str, close: bool) -> None:
        if name == "a":
            self._in_link = not close
        elif name == "br":
            self._add(" ")

    def _close(self, name: str) -> None:
        self._end_block()
        if self._open[name]:
            while self.elements[self._stack[-1]].name != name:
                self._pop()
            self._pop()

    def _start(self, name: str, attrs: str) -> None:
        self._end_block()
        while name in ENDED_BY.get(self.elements[self._stack[-1]].name, ()) or self.elements[self._stack[-1]].name == "p":
            self._pop()
        if name in VOID:
            return
        parent = self.elements[self._stack[-1]]
        labels = " ".join("".join(found) for found in LABELS.findall(attrs)).split()
        path = self._paths.setdefault((parent.path, name, *labels), len(self._paths) + 1)
        noise = parent.left_out or _is_noise(name, attrs, labels, parent.in_article)
        self._stack.append(len(self.elements))
        self._open[name] += 1
        self.elements.append(Element(name, path, self._stack[-2], noise, parent.in_article or name in ARTICLES))


def _smooth(values: np.ndarray) -> np.ndarray:
    return np.convolve(np.pad(values, 2, mode="edge"), np.array([1, 4, 6, 4, 1]) / 16, mode="valid")


def content_blocks(paths: np.ndarray, chars: np.ndarray, marks: np.ndarray, unlinked: np.ndarray) -> np.ndarray:
    """Which blocks have a path with much unlinked text and punctuation for each of its blocks."""
    _, which = np.unique(paths, return_inverse=True)
    count = np.bincount(which)
    text_ratio, mark_ratio = (_smooth((np.bincount(which, w * unlinked) / count)[which]) for w in (chars, marks))
    fused = np.sqrt(text_ratio * (1 + mark_ratio))
    fused = (np.bincount(which, fused) / count)[which]
    return (fused >= CONTENT_SHARE * np.average(fused, weights=chars)) & (unlinked > 0.5)


def _article(elements: list[Element], blocks: list[Block], weights: np.ndarray) -> int:
    """The innermost section with nearly all content, or the article element around it."""
    held = np.bincount([b.element for b in blocks], weights, minlength=len(elements)).tolist()
    least = ARTICLE_SHARE * sum(held)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    # Elements with most of the content lie within each other, so the last to open is the innermost.
    best = max(i for i, e in enumerate(elements) if held[i] >= least and (i == 0 or e.name in SECTIONS))
    outer = best
    while outer > 0 and elements[outer].name not in ARTICLES:
        outer = elements[outer].parent
    return outer if outer > 0 else best


def main_text(page: str) -> str:
    """The blocks of a page's article, one a line."""
    reader = PageReader(page)
    elements, blocks = reader.elements, reader.blocks
    if not blocks:
        return ""
    chars = np.array([len(b.text) for b in blocks], dtype=float)
    unlinked = 1 - np.minimum(1, np.array([b.linked for b in blocks]) / chars)
    content = content_blocks(np.array([elements[b.element].path for b in blocks]), chars,
                             np.array([sum(map(b.text.count, PUNCTUATION)) for b in blocks], dtype=float), unlinked)
    if not content.any():
        return ""
    article = _article(elements, blocks, chars * content)
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = i == article or (i > 0 and inside[element.parent])
    # Where nothing sets the article apart, it starts and ends with its content.
    apart = elements[article].name not in ("", "html", "body")
    members = [i for i, b in enumerate(blocks) if inside[b.element]] if apart else np.flatnonzero(content)
    first, last = members[0], members[-1]
    kept = [b.text for i, b in enumerate(blocks) if first <= i <= last and inside[b.element] and (content[i] or unlinked[i] > 0.5)]
    # Its title may stand before it.
    while first > 0 and elements[blocks[first - 1].element].name in HEADINGS:
        first -= 1
        kept.insert(0, blocks[first].text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", *kept: str) -> DataFrame:
    """The id column, the columns ``kept`` and ``text``, the main text of each page.

    Blocks stand in page order, one a line, with character references decoded and
    white space folded.  A page without an article, an empty one and a null one
    give an empty text; every row gives one, repeated rows too.  An empty table
    gives an empty one.  Columns that are not named are left behind.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select(id_col, *kept, extract(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
