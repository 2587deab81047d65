"""Exact joins of sets by similarity.

Two sets are similar when the elements that they share are a large enough part of all
that they have (Jaccard similarity).  All sets are sorted alike, rare elements first.  Then two similar
sets must share one of their first few elements, so only sets that do are compared.  No
similar pair is missed, and frequent elements rarely bring sets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sorted_sets(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """``id`` and ``elements``, the distinct elements of its set by frequency."""
    elements = sets.select("id", F.explode(F.array_distinct("elements")).alias("element")).where("element is not null")
    placed = elements.join(frequency, "element", "left").select("id", F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "element").alias("placed"))
    return placed.groupBy("id").agg(F.sort_array(F.collect_set("placed")).alias("placed")).select("id", F.col("placed.element").alias("elements"))


def _fits(smaller: Column, larger: Column, similarity: float) -> Column:
    """Whether sets of such sizes can be similar enough; a tiny margin makes up for rounding."""
    return smaller >= similarity * larger - 1e-9


def similar_sets(left: DataFrame, right: DataFrame, similarity: float) -> DataFrame:
    """All pairs of a set of ``left`` and one of ``right`` that are at least so similar.

    Both have ``id``, unique within its table, and ``elements``, an array; repeated and null elements don't count,
    and empty sets are similar to none.  Returns ``left_id``, ``right_id``, ``common``, the
    number of elements that they share, and ``similarity``.
    """
    elements = right.select("id", F.explode(F.array_distinct("elements")).alias("element"))
    frequency = elements.groupBy("element").agg(F.count(F.lit(1)).alias("sets"))
    # If more elements than these were passed over, too few would be left to share.
    first = F.size("elements") - F.ceil(similarity * F.size("elements") - 1e-9).cast("int") + 1
    sides = []
    for name, sets in (("left", left), ("right", right)):
        placed = _sorted_sets(sets, frequency)
        sides.append(placed.select(
            F.col("id").alias(f"{name}_id"), F.col("elements").alias(name), F.explode(F.slice("elements", 1, first)).alias("element")
        ))
    sizes = F.size("left"), F.size("right")
    met = sides[0].join(sides[1], "element").where(_fits(F.least(*sizes), F.greatest(*sizes), similarity))
    common = F.size(F.array_intersect("left", "right"))
    compared = met.select("left_id", "right_id", common.alias("common"), (sizes[0] + sizes[1] - common).alias("all")).distinct()
    share = F.col("common") / F.col("all")
    return compared.where(share >= similarity - 1e-9).select("left_id", "right_id", "common", share.alias("similarity"))
