"""Hard negatives for training embeddings: rows of another label that are almost as close as a positive.

Scores are inner products of whole numbers, hence exact.  Every anchor is compared with all
rows, yet most scores needn't be computed.  Anchors form a tree in which each hangs on its
nearest predecessor.  A row's score with an anchor differs from its score with the parent by
at most the length of the edge times the length of the row, so only rows whose bounds
reach a score that matters are scored again.

Rows are split into parts and anchors into blocks.  A task holds one part, and the blocks pass by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root, shuffle_partitions

POSITIVES, NEGATIVES = 5, 10
#: A negative has 30 to 90 percent of its positive's score.
WINDOW = (30, 90)
ROWS_PER_PART, ANCHORS_PER_BLOCK = 1 << 16, 1 << 10
#: Rows that are scored at once.
STRIDE = 1 << 12
#: Vectors of that squared length have scores that a double doesn't hold exactly.
LONGEST = float(1 << 52)

_NOTHING = -np.inf


def whole_steps(embedding: str | Column, steps: int) -> Column:
    """A vector in whole steps, of which one unit has ``steps``; null if it is null, or an entry is null or not finite."""
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("double")))


def grow_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each anchor's parent and the length of the edge to it, and the anchors of each depth.

    The first anchor is the root; every other hangs on the nearest one before it.
    """
    square = (anchors * anchors).sum(axis=1)
    apart = square[:, None] + square - 2 * anchors @ anchors.T
    apart[np.triu_indices(len(anchors))] = np.inf
    parent = np.argmin(apart, axis=1)
    parent[0] = 0
    edge = np.sqrt(((anchors - anchors[parent]) ** 2).sum(axis=1))
    depth = np.zeros(len(anchors), np.int64)
    for k in range(1, len(anchors)):
        depth[k] = depth[parent[k]] + 1
    return parent, edge, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def scores_in_reach(anchors: np.ndarray, tree: tuple, rows: np.ndarray, matters: Callable) -> np.ndarray:
    """Scores of ``rows`` (columns) with ``anchors`` (rows), or minus infinity where ``matters`` says no.

    ``matters(which, least, most)`` tells for the anchors ``which`` whether a score between
    the bounds ``least`` and ``most`` could count.
    """
    parent, edge, levels = tree
    length = np.sqrt((rows * rows).sum(axis=1))
    near, slack = np.zeros((len(anchors), len(rows))), np.zeros((len(anchors), len(rows)))
    scores = np.full(near.shape, _NOTHING)
    for depth, which in enumerate(levels):
        if depth:
            near[which] = near[parent[which]]
            # A little more than the bound makes up for rounding.
            slack[which] = slack[parent[which]] + edge[which, None] * length * (1 + 1e-9) + 1e-6
            wanted = matters(which, near[which] - slack[which], near[which] + slack[which])
        else:
            wanted = np.ones((len(which), len(rows)), bool)
        if 8 * wanted.sum() > wanted.size:
            near[which], slack[which] = anchors[which] @ rows.T, 0
            scores[which] = np.where(wanted, near[which], _NOTHING)
        else:
            i, j = np.nonzero(wanted)
            found = np.einsum("ij,ij->i", anchors[which[i]], rows[j])
            near[which[i], j], slack[which[i], j], scores[which[i], j] = found, 0, found
    return scores


class Best:
    """The ``k`` greatest scores of each anchor so far, equal ones by smaller row id."""

    def __init__(self, anchors: int, k: int) -> None:
        self.k, self.least = k, np.full(anchors, _NOTHING)
        self.anchor, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores of each anchor with the rows ``ids``; minus infinity never counts."""
        k = min(self.k, scores.shape[1])
        cut = np.maximum(-np.partition(-scores, k - 1, axis=1)[:, k - 1], self.least) if k == self.k else self.least
        anchor, at = np.nonzero((scores >= cut[:, None]) & (scores > _NOTHING))
        anchor, score = np.append(self.anchor, anchor), np.append(self.score, scores[anchor, at])
        row = np.append(self.row, ids[at])
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = place < self.k
        self.anchor, self.score, self.row = anchor[kept], score[kept], row[kept]
        full = place == self.k - 1
        self.least[anchor[full]] = score[full]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _against_all(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Run ``search(block, part)`` for each block of ``anchors`` and each part of ``rows``.

    Both hold ``vec_id``, ``label``, ``vector`` and ``bounds``.  ``block`` and ``part`` are
    Arrow tables of bounded size, and rows of the part come by id.
    """
    total = rows.count()
    parts = max(1, -(-total // ROWS_PER_PART), min(shuffle_partitions(rows.sparkSession), total // STRIDE))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("is_anchor", F.lit(False))
    block_size = ANCHORS_PER_BLOCK
    everywhere = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("is_anchor", F.lit(True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, block, number = None, [], [], None

        def answer() -> Iterator[pa.RecordBatch]:
            if block and part is not None:
                yield from search(pa.Table.from_batches(block), part)

        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            for piece in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
                if not len(piece):
                    continue
                if keys[piece[0]] != number:
                    yield from answer()
                    block = []
                    if keys[piece[0]] % 2:
                        part = pa.Table.from_batches(held) if held and number == keys[piece[0]] - 1 else None
                    held, number = [], keys[piece[0]]
                rest = batch.slice(piece[0], len(piece))
                if not number % 2:
                    held.append(rest)
                    continue
                while rest.num_rows:
                    room = block_size - sum(b.num_rows for b in block)
                    block.append(rest.slice(0, room))
                    rest = rest.slice(min(room, rest.num_rows))
                    if sum(b.num_rows for b in block) == block_size:
                        yield from answer()
                        block = []
        yield from answer()

    together = dealt.unionByName(everywhere).repartition(parts, "part").sortWithinPartitions("part", "is_anchor", "place", "vec_id")
    return together.mapInArrow(run, schema)


def _search(block: pa.Table, part: pa.Table, k: int, same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """For each window of scores of each anchor the ``k`` best rows of ``part`` in it: anchor, window, row and score."""
    anchors = _matrix(block.column("vector").combine_chunks())
    tree = grow_tree(anchors)
    ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
    low, high = (_matrix(block.column(c).combine_chunks()) for c in ("low", "high"))
    best = [Best(len(anchors), k) for _ in range(low.shape[1])]
    vectors = part.column("vector").combine_chunks()
    row_ids, row_labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))

    def matters(which: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        wanted = np.zeros(least.shape, bool)
        for w, found in enumerate(best):
            wanted |= (most >= np.maximum(low[which, w], found.least[which])[:, None]) & (least <= high[which, w, None])
        return wanted & fits[which]

    for start in range(0, len(row_ids), STRIDE):
        now = slice(start, start + STRIDE)
        fits = (labels[:, None] == row_labels[now]) == same_label
        if same_label:
            fits &= ids[:, None] != row_ids[now]
        scores = scores_in_reach(anchors, tree, _matrix(vectors[now]), matters)
        scores[~fits] = _NOTHING
        for w, found in enumerate(best):
            found.add(np.where((scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, _NOTHING), row_ids[now])
    for w, found in enumerate(best):
        yield ids[found.anchor], np.full(len(found.row), w), found.row, found.score


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best-scored rows in each window of each anchor, by rank from 1; equal scores by smaller id.

    ``low`` and ``high`` of an anchor list the least and greatest score of its windows.
    Returns ``anchor_id``, ``window`` (from 0), ``vec_id``, ``score`` and ``rank``.
    """

    def search(block: pa.Table, part: pa.Table) -> Iterator[pa.RecordBatch]:
        for anchor, window, row, score in _search(block, part, k, same_label):
            columns = [anchor, window.astype(np.int32), row, score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor_id", "window", "vec_id", "score"])

    nothing = F.array().cast("array<double>")
    found = _against_all(
        anchors, rows.select("vec_id", "label", "vector", nothing.alias("low"), nothing.alias("high"), F.lit(0).cast("long").alias("place")),
        search, "anchor_id long, window int, vec_id long, score long",
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives of each anchor, for each of its positives.

    ``vectors`` has integers ``vec_id`` and ``label`` and ``vector``, an array of whole numbers as doubles
    (see ``whole_steps``).  An anchor's positives are the ``positives`` other rows of its label
    with the highest scores.  The negatives of a positive are the ``negatives`` rows of other
    labels with the highest scores among those within ``window``, in percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without an id, label or vector take no part, nor do those whose
    vector isn't as long as most or has a squared length over ``LONGEST``.  Copies of a
    vector count each, and so do rows that share an id; an anchor is never compared with rows
    of its own id, and counts once, with its least label and vector.
    """
    checkpoint_root(vectors.sparkSession)
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector").dropna()
    square = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c)
    known = known.where((F.size("vector") > 0) & (square <= LONGEST))
    usual = known.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = known.where(F.size("vector") == (usual.length if usual else 0))
    # Anchors whose first entries have equal signs come in one block, so edges are short.
    signs = F.transform(F.slice("vector", 1, 16), lambda c: F.when(c >= 0, "1").otherwise("0"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").withColumn("place", F.conv(F.array_join(signs, ""), 2, 10).cast("long"))
    bounds = {"low": float("-inf"), "high": float("inf")}
    whole = anchors.select("*", *[F.array(F.lit(value)).alias(name) for name, value in bounds.items()])
    found = best_in_windows(whole, rows, positives, True).select(
        "anchor_id", F.struct(F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).alias("positive")
    )
    listed = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive")).alias("positives")).checkpoint()
    # Anchors with fewer positives get windows that hold nothing.
    places = [F.get("positives", F.lit(k))["positive_score"] for k in range(positives)]
    low = [F.coalesce(F.ceil(score * window[0] / 100).cast("double"), F.lit(float("inf"))) for score in places]
    high = [F.coalesce(F.floor(score * window[1] / 100).cast("double"), F.lit(float("-inf"))) for score in places]
    limited = anchors.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", "place", F.array(*low).alias("low"), F.array(*high).alias("high")
    )
    mined = best_in_windows(limited, rows, negatives, False)
    positive = F.get("positives", F.col("window"))
    return mined.join(listed, "anchor_id").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
