"""The main text of web pages.

A page is cut into flat text blocks.  A decision tree tells the article's blocks from
menus, adverts and other furniture by their words and link density, those of the blocks
before and after, and by the kind of element around them.  The tree is trained on the
small table of labelled blocks below.  An element whose name sounds like furniture but
that frames the page's text isn't taken for any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "furniture")

#: Labelled blocks: the features in their order, then 1 for text of the article.  ``links`` is
#: the part of the words that are link text; the last two tell what the block lies in.
LABELLED_BLOCKS = (
    # Inside an article everything counts, short lines and links too.
    (9, 0.0, 6, 0.0, 60, 0.0, 1, 0, 1), (60, 0.0, 9, 0.0, 45, 0.1, 1, 0, 1), (1, 0.0, 80, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 1, 0.0, 5, 0.4, 1, 0, 1), (3, 1.0, 70, 0.0, 90, 0.0, 1, 0, 1), (5, 0.4, 2, 0.0, 5, 0.2, 1, 0, 1),
    (120, 0.3, 4, 1.0, 0, 0.0, 1, 0, 1), (1, 1.0, 0, 0.0, 0, 0.0, 1, 0, 1), (12, 0.0, 1, 1.0, 1, 1.0, 1, 0, 1),
    (3, 0.0, 7, 0.0, 3, 0.0, 1, 0, 1), (3, 0.0, 3, 0.0, 14, 0.0, 1, 0, 1), (2, 0.0, 5, 0.0, 2, 0.0, 1, 0, 1),
    (4, 0.0, 12, 0.0, 4, 0.0, 1, 0, 1), (5, 0.0, 6, 0.0, 1, 0.0, 1, 0, 1), (6, 0.0, 9, 0.0, 6, 0.0, 1, 0, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, 1), (10, 0.9, 3, 1.0, 4, 1.0, 1, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    # Inside furniture nothing counts, also where it lies in an article.
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (8, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (40, 0.0, 1, 1.0, 60, 0.0, 0, 1, 0), (12, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0), (150, 0.0, 90, 0.0, 30, 0.0, 0, 1, 0),
    (30, 0.0, 90, 0.0, 80, 0.0, 1, 1, 0), (4, 1.0, 90, 0.0, 5, 1.0, 1, 1, 0), (60, 0.1, 50, 0.0, 40, 0.0, 1, 1, 0),
    (3, 0.0, 80, 0.0, 60, 0.0, 1, 1, 0), (90, 0.0, 30, 0.0, 0, 0.0, 1, 1, 0), (20, 0.5, 20, 0.5, 20, 0.5, 0, 1, 0),
    # Elsewhere, running text and the short blocks between it count.
    (45, 0.0, 7, 0.0, 50, 0.0, 0, 0, 1), (50, 0.1, 45, 0.0, 12, 0.0, 0, 0, 1), (25, 0.0, 50, 0.1, 3, 1.0, 0, 0, 1),
    (80, 0.2, 2, 1.0, 3, 1.0, 0, 0, 1), (15, 0.0, 40, 0.0, 4, 0.5, 0, 0, 1), (12, 0.0, 3, 1.0, 35, 0.0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 45, 0.0, 0, 0, 1), (4, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1), (2, 0.0, 40, 0.0, 55, 0.0, 0, 0, 1),
    (40, 0.0, 5, 0.0, 1, 0.0, 0, 0, 1), (60, 0.0, 40, 0.0, 0, 0.0, 0, 0, 1), (35, 0.3, 1, 0.0, 2, 1.0, 0, 0, 1),
    (18, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (36, 0.35, 1, 0.0, 0, 0.0, 0, 0, 1), (70, 0.4, 30, 0.0, 2, 0.0, 0, 0, 1),
    (1, 0.0, 40, 0.0, 36, 0.3, 0, 0, 1), (3, 0.0, 11, 0.0, 40, 0.0, 0, 0, 1), (14, 0.0, 1, 0.0, 2, 0.0, 0, 0, 1),
    (5, 0.0, 2, 1.0, 3, 0.0, 0, 0, 0), (3, 0.0, 5, 0.0, 4, 0.0, 0, 0, 0), (6, 0.0, 8, 0.0, 3, 0.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (2, 1.0, 0, 0.0, 3, 1.0, 0, 0, 0), (20, 0.9, 3, 1.0, 4, 1.0, 0, 0, 0),
    (4, 1.0, 50, 0.0, 45, 0.0, 0, 0, 0), (30, 0.8, 40, 0.0, 6, 0.5, 0, 0, 0), (3, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 0.0, 0, 0, 0), (5, 0.0, 30, 0.0, 0, 0.0, 0, 0, 0), (2, 0.0, 4, 0.0, 0, 0.0, 0, 0, 0),
)

#: Elements whose content isn't text of the page.
_SKIPPED = "script|style|title|template|noscript|svg|iframe|object|select|textarea|button"
#: The rest of a tag; quoted values can hold a ``>``.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
_MARKUP = re.compile(
    rf"(<!--.*?(?:-->|\Z)|<({_SKIPPED})\b{_ATTRIBUTES}>.*?(?:</\2\s*>|\Z)|</?[a-z]{_ATTRIBUTES}(?:>|\Z)|<[!?][^>]*(?:>|\Z))", re.I | re.S
)
_TAG = re.compile(r"<(/?)([a-z][a-z0-9-]*)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements within a line of text; all others begin a new block.
_INLINE = frozenset("a abbr b bdi bdo br cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav aside footer form menu dialog".split())
#: Names of page parts that an element's class, id or role has alone, or first or last in a compound such as ``site-footer``.
_PARTS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter popup promo sidebar sponsor sponsored toolbar widget".split()
)
#: Names that mark furniture only alone, as they also name what an article is about.
_ALONE = frozenset("consent notice notices promotion related replies share sharing social subscribe".split())
#: Compounds that begin so tell what an element has or lacks, not what it is.
_STATES = frozenset("has no with without hide show is not".split())


def _sounds_like_furniture(tag: str) -> bool:
    for value in _NAMES.findall(tag):
        for name in value.strip("\"'").lower().split():
            parts = [part for part in re.split(r"[^a-z]+", name) if part]
            if parts and (len(parts) == 1 and parts[0] in _ALONE or parts[0] not in _STATES and not _PARTS.isdisjoint((parts[0], parts[-1]))):
                return True
    return False


@dataclass
class _Marked:
    """An element that sounds like furniture, and what it holds: words outside links, and whether a main heading."""

    form: bool
    words: int = 0
    heading: bool = False

    def frames(self, page_words: int) -> bool:
        """Whether it holds most of the page's words and its heading; an article's form needs none."""
        return 2 * self.words > page_words and (self.heading or self.form)


def text_blocks(html: str) -> list[tuple[str, int, float, bool, bool]]:
    """Blocks of a page in order: text, words, link density, in an article, in furniture."""
    blocks, parts, linked, page_words = [], [], 0, 0
    # Open elements: name, whether in an article, and the marked elements around and including it.
    stack: list[tuple[str, bool, tuple[_Marked, ...]]] = [("", False, ())]

    def close_block() -> None:
        nonlocal parts, linked, page_words
        words = " ".join(unescape("".join(parts)).split())
        if words:
            n = words.count(" ") + 1
            blocks.append((words, n, min(1.0, linked / n), *stack[-1][1:]))
            page_words += max(0, n - linked)
            for element in stack[-1][2]:
                element.words += max(0, n - linked)
        parts, linked = [], 0

    pieces = _MARKUP.split(html)
    for text, markup, _ in zip(pieces[::3], [*pieces[1::3], ""], [*pieces[2::3], ""], strict=True):
        if text:
            parts.append(text)
            if any(name == "a" for name, _, _ in stack[-4:]):
                linked += len(text.split())
        if not (found := _TAG.match(markup)):
            continue
        closes, name = found[1], found[2].lower()
        if name == "br":
            parts.append(" ")
        if name not in _INLINE:
            close_block()
        if closes:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _VOID and not re.fullmatch(_SKIPPED, name):
            if name not in _INLINE:
                # A new block ends an open paragraph and what is open in it.
                inside = len(stack)
                while inside > 1 and stack[inside - 1][0] in _INLINE | {"p"}:
                    inside -= 1
                    if stack[inside][0] == "p":
                        del stack[inside:]
            _, article, marked = stack[-1]
            if name == "h1":
                for element in marked:
                    element.heading = True
            if name not in ("html", "body", "main") and (name in _FURNITURE or name == "header" and not article or _sounds_like_furniture(markup)):
                marked = (*marked, _Marked(name == "form"))
            stack.append((name, article or name in ("main", "article"), marked))
    close_block()
    return [(*block, not all(element.frames(page_words) for element in marked)) for *block, marked in blocks]


def train_tree(spark: SparkSession) -> tuple:
    """The tree as nested tuples: (feature, threshold, left, right), or (verdict,) for a leaf."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in LABELLED_BLOCKS], [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table.coalesce(1))
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(rows)

    def copied(node) -> tuple:
        if node.subtreeDepth() == 0:
            return (node.prediction() == 1,)
        split = node.split()
        return split.featureIndex(), split.threshold(), copied(node.leftChild()), copied(node.rightChild())

    return copied(model._call_java("rootNode"))


def _kept(tree: tuple, features: tuple) -> bool:
    while len(tree) > 1:
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree[0]


def main_text(html: str | None, tree: tuple) -> str:
    """The article's blocks, joined by empty lines."""
    blocks = text_blocks(html or "")
    edge = ("", 0, 0.0, False, False)
    kept = []
    for before, block, after in zip([edge, *blocks][:-1], blocks, [*blocks, edge][1:], strict=True):
        if _kept(tree, (*block[1:3], *before[1:3], *after[1:3], *block[3:])):
            kept.append(block[0])
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for each row of ``pages``.

    White space inside a block becomes one space, and character references are decoded.
    A page without an article, an empty one and a null have an empty text.
    """
    tree = train_tree(pages.sparkSession)
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, tree) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
