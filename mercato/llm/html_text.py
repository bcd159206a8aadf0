"""Main text of web pages from flat text blocks.

A page is cut into text blocks at its block-level tags.  A small decision
tree judges each block by where it stands, by its number of words and share
of link text, and by those of its neighbours.  The tree is trained on the
labelled blocks below.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Comments, declarations and tags; quoted attribute values may hold a closing bracket.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
# Their content is no markup and no text of the page.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "object", "svg", "select", "annotation", "annotation-xml"}
# Of these, all up to the end of the page is content if there is no end tag.
RAW = {"script", "style", "title", "textarea", "iframe"}
# Only these can be closed by a slash in their start tag.
FOREIGN = {"svg", "annotation", "annotation-xml"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          # formulas
          "maction", "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom",
          "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder",
          "munderover", "none", "semantics"}
# Elements whose start and end are followed; all others only part blocks.
NESTED = {"article", "aside", "blockquote", "body", "button", "details", "dialog", "div", "dl", "fieldset", "figure", "footer", "form",
          "header", "main", "menu", "nav", "ol", "section", "table", "td", "th", "ul"}
MAIN = {"article", "main"}
FRAME = {"aside", "button", "dialog", "fieldset", "footer", "menu", "nav"}
# Words in class, id and role that name a part of the frame around an article, or the article.
FRAME_WORDS = {"ad", "ads", "alert", "banner", "complementary", "consent", "contentinfo", "dialog", "discussion", "disqus", "form", "gdpr", "login",
               "masthead", "menu", "modal", "nav", "notice", "notices", "pager", "popup", "promo", "promos", "related", "replies", "reply", "search",
               "share", "signup", "skip", "social", "toolbar", "widget", "widgets"}
FRAME_STEMS = ("adsense", "advert", "breadcrumb", "comment", "cookie", "footer", "navbar", "navigation", "newsletter", "pagination", "promoted",
               "recommend", "sharing", "sidebar", "sponsor", "subscri")
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names such as has-sidebar say what else the page has.
ASIDE_NAMES = re.compile(r"\b(?:has|with|no)-\S+", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")

# Each form of a page is a place of its own, from IN_FORM on, until all of the page is read.
ELSEWHERE, IN_MAIN, IN_FRAME, IN_FORM = 0, 1, 2, 3
FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after")
# Hand-labelled blocks: FEATURES, then 1 for main text and 0 for the rest.  Links are shares of the words.
LABELLED = (
    (1, 9, 0.0, 0, 0.0, 60, 0.0, 1), (1, 60, 0.0, 9, 0.0, 85, 0.0, 1), (1, 1, 0.0, 40, 0.0, 2, 0.0, 1), (1, 2, 0.0, 1, 0.0, 30, 0.1, 1),
    (1, 4, 1.0, 50, 0.0, 44, 0.0, 1), (1, 120, 0.05, 3, 0.0, 0, 0.0, 1), (1, 3, 0.0, 0, 0.0, 0, 0.0, 1), (1, 25, 0.4, 18, 0.2, 7, 0.0, 1),
    (1, 12, 0.0, 6, 1.0, 14, 0.0, 1), (1, 7, 0.0, 80, 0.0, 5, 1.0, 1), (1, 33, 1.0, 20, 0.0, 21, 0.0, 1), (1, 1, 1.0, 2, 0.0, 9, 0.0, 1),
    (2, 1, 1.0, 0, 0.0, 1, 1.0, 0), (2, 2, 1.0, 1, 1.0, 1, 1.0, 0), (2, 12, 0.0, 1, 1.0, 9, 0.0, 0), (2, 45, 0.0, 60, 0.0, 30, 0.0, 0),
    (2, 80, 0.0, 12, 0.0, 95, 0.0, 0), (2, 6, 0.0, 70, 0.0, 0, 0.0, 0), (2, 15, 0.3, 50, 0.0, 3, 0.0, 0), (2, 3, 0.0, 3, 0.0, 1, 0.0, 0),
    (2, 28, 0.1, 1, 0.0, 40, 0.0, 0), (2, 9, 0.0, 33, 0.0, 0, 0.0, 0), (2, 150, 0.0, 9, 0.0, 2, 0.0, 0), (2, 1, 0.0, 8, 0.5, 90, 0.0, 0),
    (0, 70, 0.0, 55, 0.0, 62, 0.0, 1), (0, 35, 0.05, 8, 0.0, 48, 0.0, 1), (0, 110, 0.1, 2, 1.0, 3, 1.0, 1), (0, 22, 0.0, 40, 0.0, 19, 0.0, 1),
    (0, 8, 0.0, 3, 1.0, 65, 0.0, 1), (0, 6, 0.0, 72, 0.0, 58, 0.0, 1), (0, 3, 0.0, 30, 0.0, 41, 0.0, 1), (0, 16, 0.1, 25, 0.0, 2, 1.0, 1),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 4, 1.0, 2, 1.0, 3, 1.0, 0), (0, 12, 0.9, 5, 1.0, 8, 0.8, 0), (0, 30, 0.8, 4, 1.0, 2, 1.0, 0),
    (0, 2, 0.0, 3, 1.0, 4, 1.0, 0), (0, 5, 0.0, 4, 1.0, 2, 1.0, 0), (0, 3, 0.0, 2, 0.0, 4, 0.0, 0), (0, 6, 0.0, 5, 0.5, 0, 0.0, 0),
    (0, 4, 0.5, 90, 0.0, 3, 1.0, 0), (0, 9, 1.0, 45, 0.0, 38, 0.0, 0), (0, 2, 0.0, 0, 0.0, 3, 1.0, 0), (0, 5, 0.0, 9, 1.0, 4, 0.0, 0),
)


@dataclass
class Block:
    text: str
    place: int
    words: int
    links: float


def place_of(tag: str, attributes: str, outer: int) -> int:
    """Where the content of an element stands, given where the element itself stands."""
    if outer == IN_FRAME or tag in FRAME:
        return IN_FRAME
    if tag in MAIN and outer != IN_MAIN:
        return IN_MAIN
    if tag == "body" or not attributes:
        names = set()
    else:
        values = " ".join(ASIDE_NAMES.sub("", "".join(v)) for v in NAMES.findall(attributes))
        names = {part.lower() for part in NAME_PARTS.findall(values)}
    if tag == "form":
        names -= {"form", *MAIN_WORDS}  # mainForm is no more than a form
    if names & FRAME_WORDS or any(name.startswith(FRAME_STEMS) for name in names):
        return IN_FRAME
    if tag == "header" and outer != IN_MAIN:  # an article's own header holds its title
        return IN_FRAME
    return IN_MAIN if names & MAIN_WORDS else outer


def settle_forms(blocks: list[Block], with_main: set[int]) -> None:
    """Replace the places that are forms: a form is a part of the frame unless it wraps the page.

    It wraps the page if main text starts in it, or if outside of forms there
    are only links and the frame.
    """
    wrapped = not any(b.place == IN_MAIN or b.place == ELSEWHERE and b.links < 1 for b in blocks)
    for block in blocks:
        if block.place >= IN_FORM:
            block.place = ELSEWHERE if wrapped or block.place in with_main else IN_FRAME


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, character references decoded and white space reduced."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    place, block_place, link_depth = ELSEWHERE, ELSEWHERE, 0
    parts: list[str] = []
    linked: list[str] = []
    forms = 0
    with_main: set[int] = set()  # forms in which main text starts
    unclosed: set[str] = set()  # hidden elements without a further end tag

    def enter(tag: str, attributes: str) -> int:
        nonlocal forms
        inner = place_of(tag, attributes, place)
        if tag == "form" and inner != IN_FRAME:
            inner = IN_FORM + forms
            forms += 1
        elif inner == IN_MAIN and place >= IN_FORM:
            with_main.add(place)
        return inner

    def add(raw: str) -> None:
        parts.append(raw)
        if link_depth:
            linked.append(raw)

    def close_block() -> None:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            words = text.count(" ") + 1
            blocks.append(Block(text, block_place, words, min(1.0, len("".join(linked).split()) / words)))
        parts.clear()
        linked.clear()

    at = 0
    while found := MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in HIDDEN:
            if not closing and tag not in unclosed and not (tag in FOREIGN and attributes.endswith("/")):
                end = re.compile(rf"</{re.escape(tag)}(?![\w-])[^>]*>", re.I).search(html, at)
                if end:
                    at = end.end()
                elif tag in RAW:
                    at = len(html)
                else:
                    unclosed.add(tag)
            continue
        if tag == "a":
            link_depth = 0 if closing else 1
        if tag in INLINE and tag != "span":
            continue
        if tag not in NESTED and tag != "span":  # a paragraph or the like: its own names hold for its block alone
            close_block()
            block_place = place if closing else enter(tag, attributes)
            continue
        if not closing:
            open_tags.append((tag, place))
            inner = enter(tag, attributes)
        elif tag == "span":
            if not open_tags or open_tags[-1][0] != "span":
                continue
            inner = open_tags.pop()[1]
        elif any(tag == name for name, _ in open_tags):
            while True:
                name, inner = open_tags.pop()
                if name == tag:
                    break
        else:
            inner = place
        if tag != "span" or inner != place:
            close_block()
            block_place = inner
        place = inner
    add(html[at:])
    close_block()
    settle_forms(blocks, with_main)
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row of FEATURES for each block; there is nothing before the first and after the last."""
    own = np.array([(b.place, b.words, b.links) for b in blocks], float).reshape(-1, 3)
    padded = np.vstack([np.zeros((1, 3)), own, np.zeros((1, 3))])
    return np.hstack([own, padded[:-2, 1:], padded[2:, 1:]])


@dataclass
class Tree:
    """A binary decision tree: rows up to the limit of a feature go left."""

    value: float
    feature: int = -1
    limit: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, depth: int = 5) -> Tree:
        """Split where the summed squared error falls most, until a leaf is pure."""
        best = (len(y) * y.var() - 1e-9, -1, 0.0)
        for k in range(x.shape[1] if depth else 0):
            for limit in np.unique(x[:, k])[:-1]:
                left = x[:, k] <= limit
                best = min(best, (left.sum() * y[left].var() + (~left).sum() * y[~left].var(), k, float(limit)))
        _, feature, limit = best
        if feature < 0:
            return cls(float(y.mean()))
        left = x[:, feature] <= limit
        return cls(float(y.mean()), feature, limit, cls.fit(x[left], y[left], depth - 1), cls.fit(x[~left], y[~left], depth - 1))

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.value)
        left = x[:, self.feature] <= self.limit
        out = np.empty(len(x))
        out[left], out[~left] = self.left.predict(x[left]), self.right.predict(x[~left])
        return out


def block_classifier() -> Tree:
    table = np.array(LABELLED, float)
    return Tree.fit(table[:, :-1], table[:, -1])


def main_text(html: Column) -> Column:
    """The main text of a page: its blocks joined by one space; empty if there is none or html is null."""
    tree = block_classifier()

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        found = [text_blocks(page or "") for page in pages]
        kept = iter(tree.predict(np.vstack([np.zeros((0, len(FEATURES))), *map(features, found)])) > 0.5)
        return pd.Series([" ".join([b.text for b in blocks if next(kept)]) for blocks in found], dtype=object)

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
