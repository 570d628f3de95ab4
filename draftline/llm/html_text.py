"""Main text of web pages.

A page is flattened into blocks of text. A small decision tree decides for each block whether it belongs to the
article, from the word counts and link densities of the block and its neighbours and from the element it stands in.
The tree is grown from the labelled table below, which describes the blocks of a few typical pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.llm.labelled import read_table

UNSEEN = frozenset(("script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "option", "button", "textarea"))
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
AROUND_TAGS = frozenset(("nav", "footer", "aside", "dialog", "menu"))
ARTICLE_TAGS = frozenset(("article", "main"))
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|newsletter|notice|"
    r"pager|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# In an article a longer name tells of surroundings only if the rest of it says nothing: "related-posts", but not
# "related-work". Adverts and comments are named by any part.
PLAIN_PARTS = frozenset("area bar block blocks box buttons container content inner items left link links list outer panel posts right row section slot top wrap wrapper".split())
ALWAYS_AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|repl(?:y|ies)|sponsor\w*)(?:$|[\s_-])", re.IGNORECASE)
AROUND_ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "menu", "menubar"))
# An article of this name is one entry of a discussion.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comment|reply)(?:$|[\s_-])", re.IGNORECASE)
SPACE = re.compile(r"\s+")
CELLS = ("td", "th", "caption", "table", "template")
# Elements whose end tag may be left out: the elements that a start tag ends, and those that shield what is around them.
ENDED_BY = {
    "p": (("p",), ("button", "object", *CELLS)),
    "li": (("li",), ("ul", "ol", "menu", *CELLS)),
    "dt": (("dt", "dd"), ("dl", *CELLS)),
    "dd": (("dt", "dd"), ("dl", *CELLS)),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select", "datalist")),
    "td": (("td", "th"), ("table", "template")),
    "th": (("td", "th"), ("table", "template")),
    "tr": (("caption", "tr", "td", "th"), ("table", "template")),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("caption", "thead", "tbody", "tfoot", "tr", "td", "th"), ("table", "template"))),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main "
    "menu nav ol p pre search section summary table ul".split()
)

# Blocks of typical pages in page order: words, of these in links, place (0 outside any telling element, 1 in the
# article, 2 in a menu, advert, notice, footer or the like), and whether the block belongs to the article.
LABELLED_PAGES = (
    ((2, 2, 2, 0), (1, 1, 2, 0), (9, 0, 2, 0), (8, 0, 1, 1), (120, 2, 1, 1), (64, 0, 1, 1), (3, 0, 1, 1), (12, 1, 2, 0)),
    ((1, 1, 2, 0), (1, 1, 2, 0), (14, 0, 2, 0), (4, 0, 1, 1), (2, 0, 1, 1), (30, 0, 1, 1), (6, 6, 1, 1), (45, 3, 1, 1), (9, 0, 2, 0)),
    ((40, 0, 2, 0), (11, 0, 1, 1), (210, 8, 1, 1), (85, 0, 2, 0), (60, 0, 2, 0), (7, 2, 2, 0)),
    ((3, 3, 0, 0), (2, 2, 0, 0), (2, 2, 0, 0), (9, 0, 0, 1), (75, 1, 0, 1), (12, 0, 0, 1), (130, 4, 0, 1), (4, 4, 0, 0), (5, 3, 0, 0)),
    ((1, 1, 0, 0), (4, 2, 0, 0), (6, 0, 0, 1), (55, 0, 0, 1), (48, 2, 0, 1), (3, 3, 0, 0), (8, 8, 0, 0), (2, 0, 0, 0)),
    ((5, 5, 1, 1), (7, 0, 1, 1), (33, 33, 1, 1), (18, 2, 1, 1), (25, 0, 2, 0), (90, 0, 2, 0)),
    ((7, 0, 1, 1), (1, 0, 1, 1), (5, 0, 2, 0)),
    ((25, 0, 0, 1), (31, 0, 0, 1), (3, 0, 0, 1), (22, 1, 0, 1)),
    ((6, 0, 0, 1), (14, 0, 0, 1)),
    # Encyclopedias and reference lists: much of the text is linked, and headings are short.
    ((2, 2, 2, 0), (2, 0, 1, 1), (60, 14, 1, 1), (2, 0, 1, 1), (45, 20, 1, 1), (30, 17, 1, 1), (1, 0, 1, 1), (12, 8, 1, 1), (9, 7, 1, 1), (14, 13, 1, 1), (4, 4, 1, 1)),
    ((1, 1, 0, 0), (2, 2, 0, 0), (2, 0, 0, 1), (80, 20, 0, 1), (2, 0, 0, 1), (50, 25, 0, 1), (1, 0, 0, 1), (2, 0, 0, 1), (40, 28, 0, 1), (2, 0, 0, 1), (16, 11, 0, 1), (13, 9, 0, 1), (2, 2, 0, 0)),
    ((1, 0, 0, 1), (35, 12, 0, 1), (1, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 1), (28, 0, 0, 1), (2, 0, 0, 1)),
    ((5, 5, 1, 1), (2, 0, 1, 1), (1, 0, 1, 1), (40, 9, 1, 1), (6, 6, 1, 1), (3, 0, 1, 1), (4, 4, 1, 1), (2, 0, 1, 1), (5, 5, 1, 1), (1, 0, 1, 1)),
    ((4, 4, 1, 1), (9, 7, 1, 1), (3, 3, 1, 1), (1, 0, 1, 1), (2, 2, 1, 1), (2, 1, 1, 1), (1, 1, 1, 1), (20, 13, 1, 1), (3, 3, 1, 1), (50, 30, 1, 1), (2, 2, 1, 1)),
    ((6, 6, 1, 1), (2, 0, 1, 1), (2, 2, 1, 1), (4, 3, 1, 1), (9, 9, 1, 1), (5, 3, 1, 1), (1, 1, 1, 1), (3, 2, 1, 1), (2, 2, 1, 1), (1, 0, 1, 1), (3, 3, 1, 1)),
    ((6, 6, 0, 0), (16, 11, 0, 1), (5, 5, 0, 0), (40, 25, 0, 1), (3, 3, 0, 0), (9, 7, 0, 1), (2, 2, 0, 0), (11, 4, 0, 1), (1, 1, 0, 0), (8, 0, 0, 1), (3, 3, 0, 0)),
    ((3, 3, 0, 0), (6, 0, 0, 1), (2, 0, 0, 1), (30, 4, 0, 1), (2, 2, 0, 0), (12, 1, 0, 1)),
    ((5, 5, 0, 0), (5, 0, 0, 1), (1, 0, 0, 1), (9, 0, 0, 1), (4, 4, 0, 0), (9, 3, 0, 1)),
    ((3, 0, 0, 1),),
    ((7, 1, 0, 1),),
    ((2, 0, 0, 1), (9, 0, 0, 1), (4, 0, 0, 1)),
    ((1, 0, 0, 1), (5, 0, 0, 1), (8, 3, 0, 1)),
    ((6, 2, 0, 1), (12, 0, 0, 1), (1, 0, 0, 1)),
    ((2, 0, 0, 1), (3, 1, 0, 1), (6, 3, 0, 1)),
    ((4, 4, 0, 0), (2, 0, 0, 1), (2, 0, 0, 1), (40, 0, 0, 1), (3, 3, 0, 0), (30, 0, 0, 1)),
    ((2, 2, 0, 0), (1, 0, 0, 1), (2, 0, 0, 1), (24, 11, 0, 1), (7, 7, 0, 0), (12, 5, 0, 1), (6, 6, 0, 0), (18, 0, 0, 1), (5, 5, 0, 0)),
    ((3, 3, 0, 0), (1, 0, 0, 0), (2, 2, 0, 0), (2, 0, 0, 0), (3, 3, 0, 0), (1, 0, 0, 1), (25, 9, 0, 1), (5, 5, 0, 0), (1, 0, 0, 0)),
)


def tells_surroundings(names: str, in_article: bool) -> bool:
    """Whether the class and id names of an element say that it stands around an article."""
    if not in_article or ALWAYS_AROUND.search(names):
        return bool(AROUND_NAMES.search(names))
    telling = [[part for part in re.split("[_-]+", name.lower()) if part not in PLAIN_PARTS] for name in names.split()]
    return any(name and all(map(AROUND_NAMES.fullmatch, name)) for name in telling)


class Blocks(HTMLParser):
    """Text blocks of a page with their words, linked words and place.

    Unclosed elements are closed by the next sibling where HTML allows to leave out their end tag, and by the end of the
    element around them. A page that breaks off keeps the text so far.

    Forms and elements with a telling name are surroundings unless an article stands in them: then they are wrappers of
    the page. Articles in menus, asides and footers are teasers, and articles in other articles are comments.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        # Of every form and named element: the one around it (-1 for none), and whether an article stands in it.
        self.wrappers: list[list[int]] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.block_depths: list[int] = []
        self.unseen = self.links = 0
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.found: list[tuple[str, int, int, int, int]] = []

    @property
    def blocks(self) -> list[tuple[str, int, int, int]]:
        return [(*block, 2 if wrapper >= 0 and not self.wrappers[wrapper][1] else place) for *block, place, wrapper in self.found]

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.found.append((text, text.count(" ") + 1, len("".join(self.linked).split()), *self.place()))
        self.parts, self.linked = [], []

    def place(self) -> tuple[int, int]:
        """Place of the innermost open element, and the innermost form or named element since the last article began."""
        return self.open[-1][1:] if self.open else (0, -1)

    def depth(self, *tags: str) -> int:
        """Where the innermost open element of these tags stands, or -1."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=-1)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop()[0]
            self.depths[tag].pop()
            if tag not in INLINE:
                self.block_depths.pop()
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"

    def end_siblings(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        for ending in ("p", tag) if tag in ENDS_PARAGRAPH else (tag,):
            ended, shields = ENDED_BY.get(ending, ((), ()))
            shield = self.depth(*shields)
            self.close_from(min((depth for depth in map(self.depth, ended) if depth > shield), default=len(self.open)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self.end_siblings(tag)
        if tag in VOID:
            return
        place, wrapper = self.place()
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        role = (named.get("role") or "").lower()
        if tag == "main" or (tag == "article" and place != 2 and not self.depths["article"] and not COMMENT_NAMES.search(names)):
            while wrapper >= 0 and not self.wrappers[wrapper][1]:
                self.wrappers[wrapper][1] = True
                wrapper = self.wrappers[wrapper][0]
            place, wrapper = 1, -1
        elif tag in AROUND_TAGS or role in AROUND_ROLES or (tag == "header" and place != 1):
            place = 2
        elif tag == "form" or role == "form" or (tag not in ("html", "body") and tells_surroundings(names, place == 1)):
            self.wrappers.append([wrapper, False])
            wrapper = len(self.wrappers) - 1
        self.depths[tag].append(len(self.open))
        if tag not in INLINE:
            self.block_depths.append(len(self.open))
        self.open.append((tag, place, wrapper))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        depth = self.depth(tag)
        if depth > self.depth(*ENDED_BY.get(tag, ((), ()))[1]) and not (tag in INLINE and self.block_depths and self.block_depths[-1] > depth):
            self.close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked.append(data)


def traits(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Word count, link density and place of each block, and word count and link density of both neighbours."""
    table = np.array([(0, 0, 0), *blocks, (0, 0, 0)], float)
    words, density = table[:, 0], table[:, 1] / np.maximum(table[:, 0], 1)
    return np.stack([words[1:-1], density[1:-1], table[1:-1, 2], words[:-2], density[:-2], words[2:], density[2:]], 1)


@dataclass
class Split:
    """A node of the tree: rows whose trait is at most ``limit`` go to ``low``; leaves are booleans."""

    trait: int
    limit: float
    low: Split | bool
    high: Split | bool


def grow(rows: np.ndarray, truth: np.ndarray, depth: int = 8) -> Split | bool:
    """A decision tree that lowers the Gini impurity most with each split; equal splits go to the first trait."""
    if depth == 0 or truth.all() or not truth.any():
        return bool(truth.mean() >= 0.5)

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    found = []
    for trait in range(rows.shape[1]):
        values = np.unique(rows[:, trait])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, trait] <= limit
            found.append((round(impurity(truth[low]) + impurity(truth[~low]), 9), trait, limit))
    if not found:
        return bool(truth.mean() >= 0.5)
    _, trait, limit = min(found)
    low = rows[:, trait] <= limit
    return Split(trait, limit, grow(rows[low], truth[low], depth - 1), grow(rows[~low], truth[~low], depth - 1))


def train_tree() -> Split | bool:
    rows = np.concatenate([traits([block[:3] for block in page]) for page in LABELLED_PAGES])
    return grow(rows, np.array([block[3] for page in LABELLED_PAGES for block in page], bool))


def decide(tree: Split | bool, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    low = rows[:, tree.trait] <= tree.limit
    kept = np.zeros(len(rows), bool)
    kept[low], kept[~low] = decide(tree.low, rows[low]), decide(tree.high, rows[~low])
    return kept


def extract(html: str | None, tree: Split | bool) -> str:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not blocks:
        return ""
    kept = decide(tree, traits([block[1:] for block in blocks]))
    return " ".join(block[0] for block, keep in zip(blocks, kept, strict=True) if keep)


def main_text(html: Column) -> Column:
    """The article of a page as one line of text; empty for a null page or one without an article."""
    tree = train_tree()

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([extract(page, tree) for page in column], dtype=object)

    return text(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
