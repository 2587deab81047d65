"""Companies whose accounts are built alike, whatever their size.

A company's profile tells how far each of its amounts lies above or below what is usual.
Profiles are divided by random projections, again and again at the median, until few are
left together; only those are compared.  Several such trees make up for neighbours that
one of them separates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root
from .reported_amounts import reported_amounts

PEERS = 10
TREES = 12
#: Most profiles that are compared with each other in one leaf.
LEAF = 1024


def company_profiles(reports: DataFrame) -> DataFrame:
    """``filer`` and ``profile``, an array of ``concept`` and ``value``, from each company's latest report.

    A value is the logarithm of the amount, less the company's mean, less what is then the mean
    of all companies with the concept.  Profiles without a value other than 0 are left out.
    """
    checkpoint_root(reports.sparkSession)
    latest = reports.groupBy("filer").agg(F.max(F.struct("year", "report_id")).alias("latest")).select("latest.report_id")
    amounts = reported_amounts(reports.join(latest, "report_id", "left_semi")).where("amount <> 0")
    logs = amounts.withColumn("log", F.log(F.abs(F.col("amount").cast("double"))))
    above = logs.withColumn("above", F.col("log") - F.avg("log").over(Window.partitionBy("filer"))).select("filer", "concept", "above").checkpoint()
    usual = above.groupBy("concept").agg(F.avg("above").alias("usual"))
    values = above.join(usual, "concept").withColumn("value", F.col("above") - F.col("usual"))
    profiles = values.groupBy("filer").agg(F.sort_array(F.collect_list(F.struct("concept", "value"))).alias("profile"))
    return profiles.where(F.exists("profile", lambda entry: F.abs(entry["value"]) > 1e-9))


def divide_into_leaves(profiles: DataFrame, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """``tree``, ``node``, ``filer`` and ``profile``: each profile in one leaf of every tree.

    Nodes are halved at the median, so leaves are equally large however alike profiles are.
    """
    checkpoint_root(profiles.sparkSession)
    placed = profiles.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).withColumn("node", F.lit(1).cast("long")).checkpoint()
    left, level = profiles.count(), 0
    while left > leaf:
        def towards(entry, level=level):
            return F.pmod(F.xxhash64(entry["concept"], F.col("tree"), F.lit(level)), F.lit(1 << 20)) / float(1 << 19) - 1

        along = F.aggregate("profile", F.lit(0.0), lambda total, entry: total + entry["value"] * towards(entry))
        # Equal profiles are told apart by a trace of noise, so that they can be halved too.
        noise = F.pmod(F.xxhash64("filer", "tree", F.lit(level)), F.lit(1 << 20)) * 1e-13
        placed = placed.withColumn("along", along + noise)
        middle = placed.groupBy("tree", "node").agg(F.percentile_approx("along", 0.5, 1000).alias("middle"))
        placed = placed.join(middle, ["tree", "node"]).withColumn("node", 2 * F.col("node") + (F.col("along") > F.col("middle")).cast("int"))
        placed = placed.drop("along", "middle").checkpoint()
        left, level = (left + 1) // 2, level + 1
    return placed


def _closest(leaf: pa.Table, peers: int) -> pa.RecordBatch:
    """The most similar profiles to each one of a leaf."""
    filers, profiles = leaf["filer"].combine_chunks(), leaf["profile"].combine_chunks()
    entries = profiles.flatten()
    concept = entries.field("concept").dictionary_encode()
    row = np.repeat(np.arange(len(leaf)), np.diff(profiles.offsets.to_numpy()))
    matrix = np.zeros((len(leaf), len(concept.dictionary)))
    matrix[row, concept.indices.to_numpy()] = entries.field("value").to_numpy()
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarity = np.round(matrix @ matrix.T, 12)
    np.fill_diagonal(similarity, -np.inf)
    order = np.argsort(filers.to_numpy(), kind="stable")
    best = order[np.argsort(-similarity[:, order], axis=1, kind="stable")[:, : min(peers, len(leaf) - 1)]]
    one = np.repeat(np.arange(len(leaf)), best.shape[1])
    return pa.RecordBatch.from_arrays(
        [filers.take(pa.array(one)), filers.take(pa.array(best.ravel())), pa.array(similarity[one, best.ravel()])], ["filer", "peer", "similarity"]
    )


def similar_companies(profiles: DataFrame, peers: int = PEERS, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """``filer``, ``peer``, ``rank`` and ``similarity`` (cosine) of the ``peers`` most similar companies to each.

    Equally similar ones are ranked by their number.  Up to ``leaf`` companies are all compared;
    beyond that, a few of the most similar ones can be missed.
    """
    divided = divide_into_leaves(profiles, trees, leaf)

    def compare(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_closest(table, peers)])

    kind = profiles.schema["filer"].dataType.simpleString()
    pairs = divided.groupBy("tree", "node").applyInArrow(compare, f"filer {kind}, peer {kind}, similarity double")
    found = pairs.groupBy("filer", "peer").agg(F.max("similarity").alias("similarity"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("filer").orderBy(F.desc("similarity"), "peer")))
    return ranked.where(F.col("rank") <= peers).select("filer", "peer", "rank", "similarity")
