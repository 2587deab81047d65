"""Concepts that companies report together, and reports that lack some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .identity import connected_ticker_groups

#: Two concepts belong together if so many percent of the reports that give one of them give both.
TOGETHER = 90
LEAST_CONCEPTS = 3


def report_concepts(reports: DataFrame) -> DataFrame:
    """``report_id``, ``filer``, ``year`` and the ``concepts`` that each report names, in binary order."""
    named = F.filter(F.array_distinct(F.col("items.concept")), lambda concept: concept.isNotNull())
    return reports.select("report_id", "filer", "year", F.sort_array(named).alias("concepts"))


def find_bundles(given: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Each ``bundle``, the sorted concepts that are connected by belonging together.

    ``given`` has each report's distinct ``concepts``.  Pairs are formed within a report and summed
    in its task, so no more rows are shuffled than there are pairs of concepts.
    """
    following = F.transform("concepts", lambda a, k: F.transform(
        F.slice("concepts", k + 1, F.size("concepts")), lambda b: F.struct(a.alias("a"), b.alias("b"))
    ))
    pairs = given.select(F.explode(F.flatten(following)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("both")).checkpoint()
    # Each concept is also paired with itself, which counts its reports.
    alone = pairs.where("a = b").select("a", F.col("both").alias("n"))
    counted = pairs.where("a < b").join(alone.withColumnRenamed("n", "n_a"), "a").join(alone.select(F.col("a").alias("b"), F.col("n").alias("n_b")), "b")
    linked = counted.where(100 * F.col("both") >= together * (F.col("n_a") + F.col("n_b") - F.col("both")))
    # Concepts take both parts in the graph of filers and tickers: a concept links itself and its partners.
    edges = linked.select(F.explode(F.array(*[F.struct(F.col(x).alias("filer"), F.col(y).alias("ticker")) for x in "ab" for y in "ab"])).alias("edge"))
    members, _ = connected_ticker_groups(edges.select("edge.*").distinct())
    bundles = members.groupBy("label").agg(F.sort_array(F.collect_list("ticker")).alias("bundle"))
    return bundles.where(F.size("bundle") >= LEAST_CONCEPTS).select("bundle")


def missing_from_bundles(given: DataFrame, bundles: DataFrame) -> DataFrame:
    """One row per concept that a report lacks of a bundle of which it gives more than half.

    ``given`` counts the bundle's concepts that the report gives.
    """
    named = given.select("report_id", "filer", "year", F.explode("concepts").alias("concept"))
    found = named.join(bundles.select("bundle", F.explode("bundle").alias("concept")), "concept").groupBy("report_id", "filer", "year", "bundle").agg(
        F.collect_list("concept").alias("has")
    )
    partial = found.where((2 * F.size("has") > F.size("bundle")) & (F.size("has") < F.size("bundle")))
    return partial.select(
        "report_id", "filer", "year", F.explode(F.array_except("bundle", "has")).alias("missing"), F.size("has").cast("long").alias("given"), "bundle"
    )
