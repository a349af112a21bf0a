"""Main text of web pages.

A page is cut into flat text blocks at its block-level tags. Each block is described by its
word count and link density, those of its neighbours, and what its enclosing elements are
marked as. A decision tree, grown from a small labelled table of such blocks, tells article
text from menus, notices, adverts, comments and other surroundings.

A null or empty page, or one without article text, gives an empty text. Pages of any length are
read whole, and repeated rows give a text each.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled blocks: what the block stands in (article, page, aside), its words and the share of
#: them in links, the same for the block before and after, and 1 for article text.
#: ``aside`` is any element marked as a menu, header, footer, notice, advert, form or comments.
LABELLED_BLOCKS = """
article  60 0.00   8 0.00  45 0.00  1
article   8 0.00   3 1.00  60 0.00  1
article   1 0.00  30 0.00   2 0.00  1
article   2 0.00   1 0.00  80 0.00  1
article   3 0.00   3 0.00   0 0.00  1
article  90 0.10  50 0.00   4 0.00  1
article  12 0.40  40 0.00  35 0.00  1
article   1 1.00  40 0.00  55 0.00  1
article 400 0.02   0 0.00   0 0.00  1
article   6 0.00   0 0.00   0 0.00  1
article  60 0.00  40 0.00   3 1.00  1
article  25 0.00   8 0.00   5 1.00  1
article   6 0.00  45 0.00   2 1.00  1
article  70 0.00   3 1.00   4 1.00  1
article   5 1.00  70 0.00   4 1.00  0
article   4 1.00   5 1.00   6 1.00  0
article   1 1.00  40 0.00   2 1.00  0
article   1 1.00   2 1.00   1 1.00  0
article   1 1.00   2 1.00  55 0.00  0
article   6 1.00   4 1.00  12 0.00  0
article   3 1.00   3 1.00   0 0.00  0
page     70 0.00  10 0.00  55 0.00  1
page     45 0.05  60 0.00  12 0.00  1
page     25 0.00  40 0.00  30 0.00  1
page      9 0.00  35 0.00  50 0.00  1
page    200 0.00   2 1.00   3 1.00  1
page     30 0.00   4 1.00  25 0.10  1
page     55 0.00  60 0.00   3 1.00  1
page     25 0.00   2 1.00   2 1.00  1
page     80 0.00   4 1.00   1 1.00  1
page     12 0.00  50 0.00   4 1.00  1
page      2 0.00   3 1.00  70 0.00  1
page      5 0.00  40 0.00  12 0.00  1
page      1 0.00   0 0.00  12 0.00  1
page      6 0.00  50 0.00   0 0.00  1
page      2 1.00   1 1.00   2 1.00  0
page      1 1.00  40 0.00   2 1.00  0
page      1 1.00   2 1.00   1 1.00  0
page      1 1.00   2 1.00   0 0.00  0
page      1 1.00   2 1.00  55 0.00  0
page      3 1.00   2 1.00  60 0.00  0
page      8 0.90   6 1.00   5 1.00  0
page      4 0.00   2 1.00   3 1.00  0
page      6 0.00   1 1.00   4 0.50  0
page      5 0.00   4 0.00   3 1.00  0
page      9 0.60   7 0.00   3 0.80  0
page     20 0.80  30 0.00   5 1.00  0
aside     1 1.00   1 1.00   1 1.00  0
aside     1 1.00   2 1.00   9 0.00  0
aside     1 1.00  40 0.00  55 0.00  0
aside     6 1.00  90 0.00  80 0.00  0
aside     8 0.00   1 1.00  12 0.00  0
aside    15 0.00   4 1.00  60 0.00  0
aside    40 0.00  60 0.00  35 0.00  0
aside    90 0.00  50 0.00  70 0.00  0
aside    12 0.00  80 0.00   0 0.00  0
aside     4 0.00   0 0.00   0 0.00  0
aside   200 0.05  90 0.00 120 0.00  0
aside     3 0.30 100 0.00   7 0.00  0
"""
PLACES = ("aside", "page", "article")
#: The order of the numbers that describe a block.
FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Elements whose content is never text. With the void elements they are all that a head can
#: hold, so a head needs no end tag.
SILENT = ("script", "style", "title", "noscript", "noframes", "template", "svg", "math", "iframe", "object", "select", "textarea", "canvas", "video", "audio")
#: Those that reach to the end of the page if they are never closed.
RAW = {"script", "style", "title", "noscript", "noframes", "iframe", "textarea"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "figcaption"}
ARTICLE_TAGS = {"article", "main"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: No article belongs into these, so one that starts inside them ends their effect.
LOOSE_ASIDE_TAGS = {"nav", "form"}
#: Words in an element's class, id or role that mark it as surroundings of the article. Names such
#: as "has-sidebar" tell what the element holds or lacks, not what it is.
ASIDE_MARKS = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bwithout[-_])(?<!\bno[-_])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|"
    r"footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|pager|popup|promo|recommended|related|"
    r"replies|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>", re.DOTALL)


HREF = re.compile(r"\bhref\b", re.IGNORECASE)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int


def blocks_of(html: str) -> list[Block]:
    """The page's flat text blocks in order, with white space made single and references decoded."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, int, bool]] = []
    in_link = False

    def place() -> int:
        return open_tags[-1][1] if open_tags else PLACES.index("page")

    def close_block() -> None:
        words = unescape("".join(parts)).split()
        if words:
            n_linked = min(len(words), len(unescape(" ".join(linked)).split()))
            blocks.append(Block(" ".join(words), len(words), n_linked, place()))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    at = 0
    while found := MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in ("svg", "math") and attributes.endswith("/"):
            continue
        if tag in SILENT and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html) if tag in RAW else at
        elif tag == "a":
            in_link = not closing and HREF.search(attributes) is not None
        elif tag == "br":
            add(" ")
        elif tag not in INLINE_TAGS:
            close_block()
            if closing:
                for k in range(len(open_tags) - 1, -1, -1):
                    if open_tags[k][0] == tag:
                        del open_tags[k:]
                        break
            elif tag not in VOID_TAGS and tag not in ("p", "li"):
                inside, strict = open_tags[-1][1:] if open_tags else (PLACES.index("page"), False)
                marked = ASIDE_MARKS.search(attributes) is not None
                if tag in ASIDE_TAGS or marked:
                    if tag not in ("html", "head", "body"):
                        inside, strict = PLACES.index("aside"), strict or marked or tag not in LOOSE_ASIDE_TAGS
                elif tag in ARTICLE_TAGS and not strict:
                    inside = PLACES.index("article")
                open_tags.append((tag, inside, strict))
    add(html[at:])
    close_block()
    return blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks]).reshape(-1, 2)
    none = np.zeros((1, 2))
    before, after = np.vstack([none, own[:-1]]), np.vstack([own[1:], none])
    return np.hstack([np.array([[b.place] for b in blocks]).reshape(-1, 1), own, before[: len(own)], after[: len(own)]])


def grow(rows: np.ndarray, kept: np.ndarray) -> tuple | bool:
    """A decision tree (feature, limit, tree up to it, tree above it) by least Gini impurity."""
    if kept.all() or not kept.any():
        return bool(kept[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(side.sum() * kept[side].mean() * (1 - kept[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, limit, low)
    if best is None:
        return bool(kept.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow(rows[low], kept[low]), grow(rows[~low], kept[~low])


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    """The tree grown from ``LABELLED_BLOCKS``."""
    table = [line.split() for line in LABELLED_BLOCKS.strip().splitlines()]
    rows = np.array([[PLACES.index(place), *map(float, numbers)] for place, *numbers in table])
    return grow(rows[:, :-1], rows[:, -1] > 0)


def decide(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(html: str | None) -> str:
    """Blocks of the article in page order, one to a line."""
    blocks = blocks_of(html or "")
    return "\n".join(b.text for b, row in zip(blocks, describe(blocks), strict=True) if decide(block_tree(), row))


def extract(html: Column) -> Column:
    """The main text of each page."""

    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return F.arrow_udf(of_batch, "string")(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its address, main text and that text's length in characters."""
    texts = pages.select("page_id", "url", extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
