"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix should take it.  Among all rates that
give each source its target number of words, entropy balancing picks those closest to
one in relative entropy, with no rate above ``MAX_COPIES``.  They are an exponential
tilt, ``min(MAX_COPIES, exp(tilt * size))`` with one tilt for each source: the solution
of a convex dual problem, which Newton's method finds.  Spark sums words and slopes over
the corpus in each iteration; the driver holds one row per source.

Rates are rounded into whole copies by a hash of the document's id, so reruns agree.
What rounding adds or takes is settled with documents whose hash was close to the
edge between two numbers of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a share of all words.
MIX_SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-5
#: Above so many sources, their table is shuffled instead of broadcast.
BROADCAST_SOURCES = 100_000
#: Documents expected to lie close enough to the edge to settle a source's remainder.
SETTLERS = 150


def source_targets(sizes: np.ndarray, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> np.ndarray:
    """Words that each source should give; ``sizes`` are the sources' words in order of their names.

    No target is above ``MAX_COPIES`` times its source.  What is cut off there goes to
    the other sources by weight.
    """
    sizes = np.asarray(sizes, float)
    weight = np.resize(weights, len(sizes))
    targets, open_, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * sizes.sum()
    while open_.any():
        dealt = left * weight / weight[open_].sum()
        full = open_ & (dealt > MAX_COPIES * sizes)
        if not full.any():
            targets[open_] = dealt[open_]
            break
        targets[full] = MAX_COPIES * sizes[full]
        left -= targets[full].sum()
        open_ &= ~full
    return targets


def _rate(tilt: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(F.lit(1.0), tilt * F.col("size"))))


def _beside(rows: DataFrame, sources: pd.DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, null included."""
    table = rows.sparkSession.createDataFrame(
        [(name if isinstance(name, str) else None, *map(float, values)) for name, *values in sources.itertuples(index=False)],
        "known_source string, " + ", ".join(f"{c} double" for c in sources.columns[1:]),
    )
    if len(sources) <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    return rows.join(table, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")


def solve_tilts(histogram: DataFrame, sources: pd.DataFrame) -> np.ndarray:
    """Tilt of each source for which its documents' rates give its ``target``.

    ``histogram`` has ``source``, ``size`` and ``n``, the number of such documents.
    Newton steps that leave the interval known to hold the solution are replaced by its
    middle, so the search ends for any sizes.
    """
    target, total = sources["target"].to_numpy(), sources["source_size"].to_numpy()
    largest = math.log(MAX_COPIES)  # at this tilt a document of one word has all its copies
    low, high = np.full(len(sources), -40.0), np.full(len(sources), largest)
    done = target >= MAX_COPIES * total
    tilt = np.where(done, largest, np.log(np.maximum(target, 1e-9) / np.maximum(total, 1)) / np.maximum(1, sources["mean_size"]) / 2)
    words = F.col("n") * F.col("size") * F.col("rate")
    slope = F.when(F.col("rate") < MAX_COPIES, words * F.col("size")).otherwise(0.0)
    while not done.all():
        now = _beside(histogram, sources[["source"]].assign(tilt=tilt)[~done]).withColumn("rate", _rate(F.col("tilt")))
        sums = now.groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).toPandas()
        found = sources[["source"]].merge(sums, "left", "source")
        given, rise = found["words"].to_numpy(float), found["slope"].to_numpy(float)
        done |= np.abs(given - target) <= TOLERANCE * target
        low, high = np.where(given < target, tilt, low), np.where(given > target, tilt, high)
        done |= high - low < 1e-15
        # Newton on the logarithm of the words, which is close to linear in the tilt.
        with np.errstate(divide="ignore", invalid="ignore"):
            step = tilt + np.log(target / given) * given / rise
        step = np.where((step > low) & (step < high), step, (low + high) / 2)
        tilt = np.where(done, tilt, step)
    return tilt


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Choose documents that take one copy more or less, to bring their source nearer to its target.

    Time and again the pair (or single document) that helps most is changed.
    """
    group = group.sort_values(["size", "doc_id"], ascending=[False, True])
    left, size = group["left"].iloc[0], np.append(0, group["size"])
    step = np.append(0, np.where(group["up"], -1, 1))
    changed = np.zeros(len(size), bool)
    while True:
        effect = np.where(changed, -step, step) * size
        gap = np.abs(left - effect[:, None] - effect)
        np.fill_diagonal(gap, np.inf)
        pair = list(np.unravel_index(np.argmin(gap), gap.shape))
        if gap.min() >= abs(left):
            break
        left -= effect[pair].sum()
        changed[pair] ^= True
    changed = changed[1:]
    return pd.DataFrame({"settler": group["doc_id"][changed], "change": step[1:][changed].astype(np.int32)})


def source_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words of the text; null has none),
    ``source_size``, ``target`` (words asked of its source), ``rate``, ``copies`` and
    ``taken`` (``copies * size``) for each row.  A null source is one of its own and comes
    last.  Documents without words have one copy at most and take nothing.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).checkpoint()
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("n")).coalesce(8).checkpoint()
    sources = histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("n")).toPandas()
    sources = sources.sort_values("source", na_position="last", ignore_index=True)
    sources["target"] = source_targets(sources["source_size"], weights, share)
    sources["mean_size"] = sources["source_size"] / sources["n"]
    sources["tilt"] = solve_tilts(histogram, sources)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    rated = _beside(sized, sources[["source", "source_size", "target", "tilt", "n"]]).withColumn("rate", _rate(F.col("tilt")))
    rated = rated.withColumn("edge", F.col("rate") % 1 - chance).withColumn("up", F.col("edge") > 0)
    rated = rated.withColumn("copies", (F.floor("rate") + F.col("up").cast("int")).cast("int"))
    given = rated.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("left")).toPandas()
    close = _beside(rated.where((F.abs("edge") * F.col("n") < SETTLERS) & (F.col("rate") < MAX_COPIES) & (F.col("size") > 0)), given)
    kind = docs.schema["doc_id"].dataType.simpleString()
    settled = close.select("source", "doc_id", "size", "up", "left").groupBy("source").applyInPandas(_settle, f"settler {kind}, change int")
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return rated.join(settled.dropDuplicates(["settler"]), F.col("doc_id") == F.col("settler"), "left").select(
        "doc_id", "source", "size", F.col("source_size").cast("long").alias("source_size"), "target", "rate",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, numbered by ``copy`` from 1."""
    taken = source_mix(docs, weights, share).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.drop("copy", "copies").join(taken, "doc_id")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
