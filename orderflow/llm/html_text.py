"""The main text of web pages.

A page becomes a flat list of text blocks, each with its number of words and the
share of them inside links.  A decision tree over these figures, those of the
blocks before and after, and what the surrounding tags are named, tells main text
from the rest.  The tree is grown from a small table of labelled blocks.

A listed word in the name of an element that holds the page's articles, such as
``has-sidebar``, describes the layout: it doesn't count inside these articles.

Null, empty and markup-only pages give an empty text.  Unclosed tags, scripts and
comments end with the page.  Repeated rows each get their text.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm.arrow_text import add_text_columns

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
  |<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object|math)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)
  |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
  |<[/!?a-z][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\bdisplay\s*:\s*none|\saria-hidden\s*=\s*["']?true|\shidden(?:\s|=|/?$)""", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDED_BY_BLOCKS = frozenset(("p", "dt", "dd", "li", "td", "th", "tr"))
BESIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
WRAPPER_TAGS = frozenset("form div section span table tbody tr td center".split())  # may hold a whole page
ARTICLE_TAGS = frozenset(("article", "main"))
# Words in class, id and role that name parts beside the main text, and the main text.
BESIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
                         "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
                         "gdpr masthead menu modal nav navbar navigation newsletter notice notification pager "
                         "pagination popup promo promoted promotion recommended related replies reply respond "
                         "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
                         "topbar widget".split())
# Words that name no content: "comment-list" is a part beside the article, "social-history" a section of it.
PLAIN_WORDS = frozenset("area bar block body box button buttons container group icons inner item items link links list "
                        "outer panel posts row section title wrap wrapper".split())
PARAGRAPH_TAGS = frozenset("blockquote dd p pre".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "beside", "article", "paragraph")
# Labelled blocks: the features above, then 1 for main text.  Links are shares of words.
LABELLED = """
12 0 6 1 60 0 0 1 0 1
8 0 1 1 25 0 0 1 0 1
6 0 25 0 40 0 0 1 0 1
45 0 8 0 70 0 0 1 0 1
70 0.05 45 0 3 0 0 1 0 1
3 0 70 0 52 0 0 1 0 1
1 0 30 0 18 0 0 1 0 1
1 0 9 0 12 0 0 1 0 1
2 0 1 0 6 0 0 1 0 1
30 0 1 0 5 0 0 1 0 1
90 0.2 30 0 0 0 0 1 0 1
15 0.4 60 0 44 0 0 1 0 1
4 0 12 0 1 1 0 1 0 1
5 0 1 1 0 0 0 1 0 1
7 0 33 0 9 0.2 0 1 0 1
1 1 1 1 1 1 0 1 0 1
4 1 60 0 5 1 0 1 0 1
6 1 4 1 3 1 0 1 0 1
5 0.9 40 0 7 1 0 1 0 1
9 0.8 8 1 0 0 0 1 0 1
60 0 12 0 80 0 0 0 0 1
25 0 60 0 31 0 0 0 0 1
18 0.1 40 0 22 0 0 0 0 1
40 0.2 9 0 1 1 0 0 0 1
6 0 50 0 45 0 0 0 0 1
3 0 28 0 36 0 0 0 0 1
9 0 1 1 55 0 0 0 0 1
14 0 35 0 4 0.5 0 0 0 1
110 0.05 0 0 0 0 0 0 0 1
1 1 0 0 1 1 0 0 0 0
1 1 1 1 1 1 0 0 0 0
2 1 1 1 9 0 0 0 0 0
3 1 2 1 2 1 0 0 0 0
7 0.9 40 0 6 1 0 0 0 0
12 0.8 3 1 5 1 0 0 0 0
30 0.7 20 0.8 18 0.9 0 0 0 0
4 0 30 0 0 0 0 0 0 0
5 0.2 1 1 0 0 0 0 0 0
6 0 2 1 1 1 0 0 0 0
3 0 0 0 1 1 0 0 0 0
2 0 1 1 2 1 0 0 0 0
8 0 0 0 1 1 1 0 0 0
40 0 1 1 12 0 1 0 0 0
25 0 60 0 30 0 1 1 1 0
60 0 45 0 0 0 1 1 1 0
14 0 70 0 22 0 1 1 1 0
9 0 12 0 5 0 1 0 0 0
1 1 1 1 1 1 1 0 0 0
3 0.3 80 0 0 0 1 0 0 0
35 0.1 8 0 6 0 1 0 0 0
120 0 10 0 9 0 1 1 1 0
20 0 5 0 2 0 0 0 1 1
15 0 1 1 0 0 0 0 1 1
3 0 30 0 0 0 0 0 1 1
1 0 1 1 1 1 0 0 1 1
6 0 2 1 1 1 0 0 1 1
9 0.3 0 0 1 0 0 0 1 1
4 0 9 0 6 1 0 0 1 1
50 0.1 20 0 30 0 0 0 1 1
1 1 1 1 1 1 0 0 1 0
4 1 2 1 30 0 0 0 1 0
10 0.9 40 0 8 1 0 0 1 0
12 0 1 1 0 0 1 0 1 0
30 0 20 0 5 0 1 0 1 0
8 0 6 0 40 0 1 1 1 0
3 0 8 0 1 0 0 1 0 1
2 0 1 0 0 0 0 1 0 1
9 0 30 0 2 1 0 1 0 1
5 0 20 0 1 0 0 1 1 1
7 1 20 0 1 0 0 1 1 1
"""


@dataclass
class Block:
    text: str
    words: int
    links: float
    beside: bool
    article: bool
    paragraph: bool


def read_names(tag: str, attributes: str, inside: bool) -> tuple[bool, bool, bool]:
    """Whether an element's names place it beside, or in, the main text, and whether it is hidden.

    ``inside`` an article, a name places it beside only if all its words are listed or say nothing.
    """
    words = {tag}
    if "=" in attributes:
        for found in NAMES.findall(attributes):
            for name in "".join(found).split():
                parts = {w.lower() for w in PART.findall(name)}
                words |= parts - BESIDE_WORDS if inside and parts - BESIDE_WORDS - PLAIN_WORDS else parts
    hidden = bool(attributes and HIDDEN.search(attributes)) and tag not in ("html", "body")
    beside = tag in BESIDE_TAGS or bool(words & BESIDE_WORDS) and tag not in ("html", "body", "main")
    return beside or hidden, tag in ARTICLE_TAGS or bool(words & ARTICLE_WORDS), hidden


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order, character references decoded and white space single."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # the last: beside the main text even in an article
    outside = ("", False, False, False)
    article_seen = False
    pieces: list[tuple[str, bool]] = []
    links = at = 0

    def close_block() -> None:
        nonlocal pieces
        text = " ".join(html.unescape("".join(p for p, _ in pieces)).split()) if pieces else ""
        if text:
            count = len(text.split())
            linked = sum(len(html.unescape(p).split()) for p, inside in pieces if inside)
            _, beside, article, _ = open_tags[-1] if open_tags else outside
            paragraph = next((t[0] for t in reversed(open_tags) if t[0] not in INLINE), "") in PARAGRAPH_TAGS
            blocks.append(Block(text, count, min(1.0, linked / count), beside, article, paragraph))
        pieces = []

    for found in TAG.finditer(page):
        if found.start() > at:
            pieces.append((page[at:found.start()], links > 0))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        inline, closing = tag in INLINE, bool(found[2])
        if tag == "br":
            pieces.append((" ", False))
        if not inline:
            close_block()
            links = 0
        if tag == "a":
            links = 0 if closing else 1
        if closing:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
                if inline and open_tags[i][0] not in INLINE:
                    break
        elif tag not in VOID and not found[4].endswith("/"):
            if not inline:  # a new block ends an open paragraph, a new item or cell the one before
                for i in range(len(open_tags) - 1, -1, -1):
                    name = open_tags[i][0]
                    if name == "p" or name == tag and name in ENDED_BY_BLOCKS:
                        del open_tags[i:]
                        break
                    if name not in INLINE:
                        break
            _, beside, article, apart = open_tags[-1] if open_tags else outside
            named_beside, named_article, hidden = read_names(tag, found[4], article_seen and article)
            if tag == "header" and not article:
                named_beside = True
            if inline and named_beside and not beside:
                close_block()
            if tag in ARTICLE_TAGS:
                beside, article_seen = apart, True
            wrapper = tag in WRAPPER_TAGS and not article_seen and not hidden
            open_tags.append((tag, beside or named_beside, article or named_article,
                              apart or named_beside and not wrapper))
    pieces.append((page[at:], links > 0))
    close_block()
    return blocks


def features(blocks: list[Block]) -> list[tuple]:
    edge = Block("", 0, 0.0, False, False, False)
    padded = [edge, *blocks, edge]
    return [(b.words, b.links, before.words, before.links, after.words, after.links, b.beside, b.article, b.paragraph)
            for before, b, after in zip(padded, blocks, padded[2:])]


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree as nested ``(feature, limit, at most, above)``; leaves are booleans."""
    if labels.min() == labels.max():
        return bool(labels[0])

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            found = (impurity(labels[low]) + impurity(labels[~low]), feature, float(limit))
            best = min(best or found, found)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@functools.cache
def block_tree():
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return grow(table[:, :-1], table[:, -1])


def is_main(tree, row: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(page: str | None) -> str:
    """Main blocks of a page, joined by one space."""
    blocks, tree = text_blocks(page or ""), block_tree()
    return " ".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if is_main(tree, row))


def extract_main_text(df: DataFrame, html_col: str = "html", keep_html: bool = False) -> DataFrame:
    """Add ``text``, the main text of each page."""
    return add_text_columns(df, html_col, [T.StructField("text", T.StringType())],
                            lambda: lambda pages: [[main_text(p) for p in pages]], keep_html)
