"""Main text of web pages from flat text blocks.

A page is read as a row of text blocks without nesting. Whether a block belongs to the article shows in its
own word count and link density, in those of its neighbours (Kohlschütter, Fankhauser and Nejdl, 2010), and in
where it stands: in an article or main element, or in a part of the page that by name is no article, such as a menu. What
encloses the main element or the page's first article is no such part, whatever its name. A decision tree trained on the small
labelled table below weighs these. So a linked line between paragraphs stays, and a short notice between menus goes.

Defined results: a null or empty page, and one without an article, has an empty text; markup that is cut off ends
with the page; equal rows get equal texts; an empty table gives an empty result. Other columns are kept out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ratescope.llm.words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|textarea|select|button|iframe|object)\b(?>[^>]*)>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>(?:[^<>\"']|\"[^\"<>]*\"|'[^'<>]*')*)|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that don't end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements without an end tag of their own, or whose end tag authors leave out.
_OPEN = frozenset("p li dt dd tr td th thead tbody option hr img br input meta link col source area base embed param".split())
_NO_ARTICLE = frozenset("nav header footer aside form menu dialog".split())
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s\"']+)))?")
#: Names of parts that are no article. A class, id or role counts as a whole: "has-sidebar" is the page around one.
_NAME = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|hidden|menu|nav\w*|newsletter|notices?|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget"
)
#: Words that such names are joined with and that don't change what they say.
_JOINED = frozenset(
    "area articles bar block bottom box buttons container desktop form global icons inner left links list main media mobile page policy"
    " posts primary right secondary section signup site slot text top unit visually widgets wrap wrapper".split()
)
_UNSEEN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)


def _no_article(attributes: str) -> bool:
    """Whether an element is hidden or by name no article."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and _UNSEEN.search(value):
            return True
        if name in ("class", "id", "role"):
            for token in value.lower().split():
                other = [w for w in re.split(r"[^a-z]+", token) if w and w not in _JOINED]
                if other and all(map(_NAME.fullmatch, other)):
                    return True
    return False


FEATURES = ("apart", "place", "words", "links", "words_before", "links_before", "words_after", "links_after")
#: Labelled blocks made up for training: FEATURES, then 1 for article text. apart: in a part that is no article by name;
#: place: 1 in an article or main element, -1 beside one, 0 on a page without; links: share of the words in links; the
#: rest: the same of the neighbours.
LABELLED = (
    # In the article: all of its text, links too.
    (0, 1, 8, 0.0, 6, 1.0, 60, 0.0, 1), (0, 1, 60, 0.0, 8, 0.0, 45, 0.0, 1), (0, 1, 2, 1.0, 40, 0.0, 2, 1.0, 1),
    (0, 1, 12, 0.9, 3, 1.0, 4, 1.0, 1), (0, 1, 5, 1.0, 3, 1.0, 0, 0.0, 1), (0, 1, 1, 0.0, 2, 1.0, 3, 1.0, 1),
    (0, 1, 150, 0.1, 5, 1.0, 9, 1.0, 1), (0, 1, 20, 0.8, 0, 0.0, 0, 0.0, 1), (0, 1, 4, 0.0, 3, 0.0, 2, 0.0, 1),
    (0, 1, 2, 1.0, 2, 1.0, 2, 1.0, 1), (0, 1, 3, 1.0, 2, 1.0, 40, 0.0, 1), (0, 1, 6, 0.9, 50, 0.0, 3, 1.0, 1),
    (0, 1, 1, 1.0, 80, 0.0, 1, 1.0, 1), (0, 1, 2, 1.0, 3, 1.0, 2, 0.0, 1), (0, 1, 9, 0.7, 2, 1.0, 5, 1.0, 1),
    (0, 1, 1, 1.0, 1, 1.0, 1, 1.0, 1), (0, 1, 4, 0.0, 3, 1.0, 2, 1.0, 1), (0, 1, 7, 0.0, 2, 1.0, 3, 1.0, 1),
    # Beside it: nothing.
    (0, -1, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, -1, 9, 0.0, 60, 0.0, 4, 1.0, 0), (0, -1, 40, 0.0, 45, 0.0, 30, 0.0, 0),
    (0, -1, 12, 0.0, 1, 1.0, 80, 0.0, 0), (0, -1, 15, 0.5, 0, 0.0, 8, 0.0, 0), (0, -1, 70, 0.0, 12, 0.0, 0, 0.0, 0),
    # On a page without: titles, paragraphs, and linked lines between paragraphs.
    (0, 0, 8, 0.0, 6, 1.0, 60, 0.0, 1), (0, 0, 60, 0.0, 8, 0.0, 45, 0.0, 1), (0, 0, 45, 0.05, 60, 0.0, 80, 0.0, 1),
    (0, 0, 2, 0.0, 40, 0.0, 50, 0.0, 1), (0, 0, 1, 0.0, 9, 0.0, 0, 0.0, 1), (0, 0, 12, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 25, 0.2, 30, 0.0, 4, 1.0, 1), (0, 0, 150, 0.02, 8, 0.0, 10, 0.0, 1), (0, 0, 5, 0.0, 3, 0.0, 12, 0.0, 1),
    (0, 0, 30, 0.0, 2, 1.0, 2, 1.0, 1), (0, 0, 90, 0.1, 4, 0.0, 1, 1.0, 1), (0, 0, 55, 0.0, 3, 1.0, 5, 1.0, 1),
    (0, 0, 3, 0.0, 1, 1.0, 4, 0.0, 1), (0, 0, 6, 0.0, 10, 0.0, 7, 0.0, 1), (0, 0, 40, 0.0, 1, 0.0, 6, 0.0, 1),
    (0, 0, 12, 0.9, 60, 0.0, 55, 0.0, 1), (0, 0, 3, 1.0, 70, 0.0, 40, 0.0, 1), (0, 0, 20, 0.8, 45, 0.1, 90, 0.0, 1),
    (0, 0, 7, 1.0, 35, 0.0, 30, 0.1, 1), (0, 0, 8, 0.0, 40, 0.0, 2, 1.0, 1), (0, 0, 14, 0.0, 60, 0.05, 3, 1.0, 1),
    (0, 0, 5, 0.0, 25, 0.0, 1, 1.0, 1), (0, 0, 10, 0.0, 9, 0.0, 2, 1.0, 1), (0, 0, 3, 0.0, 12, 0.1, 4, 0.9, 1),
    # There too: menus, and short notices between them.
    (0, 0, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 0, 4, 1.0, 3, 1.0, 10, 0.0, 0),
    (0, 0, 6, 0.9, 40, 0.0, 5, 1.0, 0), (0, 0, 12, 0.8, 5, 1.0, 9, 0.9, 0), (0, 0, 3, 0.7, 2, 1.0, 4, 1.0, 0),
    (0, 0, 20, 0.95, 15, 0.9, 18, 1.0, 0), (0, 0, 1, 1.0, 90, 0.0, 1, 1.0, 0), (0, 0, 2, 1.0, 3, 1.0, 60, 0.0, 0),
    (0, 0, 6, 0.0, 3, 1.0, 2, 1.0, 0), (0, 0, 9, 0.0, 1, 1.0, 4, 1.0, 0), (0, 0, 4, 0.0, 2, 0.8, 3, 1.0, 0),
    # In parts that are no article: nothing, wherever they stand.
    (1, -1, 2, 1.0, 0, 0.0, 2, 1.0, 0), (1, 0, 9, 0.0, 1, 1.0, 8, 0.0, 0), (1, -1, 30, 0.0, 2, 1.0, 60, 0.0, 0),
    (1, 1, 12, 0.0, 80, 0.0, 0, 0.0, 0), (1, 0, 70, 0.0, 60, 0.0, 5, 0.0, 0), (1, 1, 1, 0.0, 1, 1.0, 8, 0.0, 0),
    (1, 0, 150, 0.0, 8, 0.0, 40, 0.0, 0), (1, 1, 5, 0.2, 30, 0.0, 0, 0.0, 0), (1, 1, 45, 0.1, 50, 0.0, 45, 0.0, 0),
    (1, 0, 3, 0.0, 7, 0.0, 3, 0.0, 0), (1, 1, 18, 0.5, 4, 0.0, 30, 0.0, 0), (1, 0, 8, 0.0, 12, 0.0, 7, 0.0, 0),
    (1, 1, 60, 0.0, 40, 0.0, 70, 0.0, 0), (1, 0, 25, 0.0, 35, 0.0, 30, 0.0, 0), (1, 1, 3, 1.0, 20, 0.0, 3, 1.0, 0),
)


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 7) -> tuple | float:
    """A decision tree by Gini impurity: (feature, value, tree up to the value, tree above), or a leaf's share of ones."""
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for f in range(x.shape[1] if depth and 0 < y.mean() < 1 else 0):
        seen = np.unique(x[:, f])
        for value in (seen[1:] + seen[:-1]) / 2:
            low = x[:, f] <= value
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if impurity < best[0]:
                best = (impurity, f, value)
    if best[1] is None:
        return float(y.mean())
    low = x[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple | float:
    table = np.array(LABELLED, float)
    return grow_tree(table[:, :-1], table[:, -1])


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, share of the words in links, 1 if in a part that is no article, 1 if in an article or main element) of
    each block, in page order."""
    blocks, text, linked, in_link, last = [], [], 0, False, 0
    # Open elements, whether each is or lies in no article, and whether it is or lies in an article or main element.
    parts: list[tuple[str, bool, bool]] = []
    article_seen = False  # later ones may be comments or teasers

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if in_link:
            linked += len(piece.split())

    def close() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            _, apart, inside = parts[-1] if parts else ("", False, False)
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), int(apart), int(inside)))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > last:
            add(html[last : token.start()])
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            text.append(" ")
        if not tag or tag in _INLINE:
            continue
        close()
        if tag in _OPEN:
            continue
        if not token["end"]:
            named = tag in _NO_ARTICLE or tag not in ("html", "body") and _no_article(token["attributes"])
            encloses = tag == "main" or tag == "article" and not article_seen
            article_seen |= encloses and not named
            _, apart, inside = parts[-1] if parts else ("", False, False)
            parts.append((tag, named or apart and not encloses, inside or tag in ("article", "main")))
        elif any(tag == part[0] for part in parts):
            while parts.pop()[0] != tag:
                pass
    add(html[last:])
    close()
    return blocks


def main_text(html: str) -> str:
    """The article's blocks, one per line."""
    blocks, kept = text_blocks(html), []
    edge = ("", 0, 0.0)
    has_article = any(inside and not apart for *_, apart, inside in blocks)
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        place = 2 * block[4] - 1 if has_article else 0
        row, tree = (block[3], place, *block[1:3], *before[1:3], *after[1:3]), block_tree()
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        if tree >= 0.5:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "html", 16_000_000):
            text = [main_text(html) for html in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
