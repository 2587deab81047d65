"""Estimates of amounts left out, and companies with similar accounts."""

import math
from collections import defaultdict

import numpy as np
import pytest
from ledgerspark.operators import similar_companies as SC
from ledgerspark.plans.tables import read_table

from .conftest import tables

SCHEMA = "report_id long, filer long, year int, items array<struct<concept: string, value: long>>"


def known_amounts(rows):
    """Amounts by report and concept in plain Python; None where a report doesn't give exactly one."""
    found = {}
    for row in rows:
        given = defaultdict(set)
        for item in row["items"] or []:
            if item and item.concept is not None:
                given[item.concept] |= {item.value} - {None}
        for concept, values in given.items():
            found[row.report_id, concept] = next(iter(values)) if len(values) == 1 else None
    return found


def cosines(reports):
    """Similarity of all pairs of companies, in plain Python."""
    latest = {}
    for row in sorted(reports, key=lambda r: (r.year, r.report_id)):
        latest[row.filer] = row
    profiles = {}
    for filer, row in latest.items():
        logs = {c: math.log(abs(a)) for (_, c), a in known_amounts([row]).items() if a}
        if logs:
            profiles[filer] = {c: x - sum(logs.values()) / len(logs) for c, x in logs.items()}
    concepts = sorted({c for p in profiles.values() for c in p})
    usual = {c: np.mean([p[c] for p in profiles.values() if c in p]) for c in concepts}
    filers = sorted(profiles)
    matrix = np.array([[profiles[f][c] - usual[c] if c in profiles[f] else 0 for c in concepts] for f in filers])
    kept = np.abs(matrix).max(axis=1) > 1e-9
    matrix, filers = matrix[kept], np.array(filers)[kept]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return filers, matrix @ matrix.T


@pytest.mark.parametrize("scale, leaf, recall", [("sf0.01", 1024, 1), ("odd", 1024, 1), ("sf0.1", 80, 0.9)])
def test_peers_against_all_pairs(spark, scale, leaf, recall):
    reports = read_table(spark, tables(scale), "annual_reports")
    filers, similarity = cosines(reports.collect())
    at = {f: k for k, f in enumerate(filers)}
    found = defaultdict(dict)
    for r in SC.similar_companies(SC.company_profiles(reports), leaf=leaf).collect():
        found[r.filer][r.rank] = r.peer
        assert r.similarity == pytest.approx(similarity[at[r.filer], at[r.peer]], abs=1e-9)
    shares = []
    for filer, peers in found.items():
        row = np.delete(similarity[at[filer]], at[filer])
        true = np.delete(filers, at[filer])[np.argsort(-np.round(row, 9), kind="stable")[:10]]
        assert sorted(peers) == list(range(1, len(true) + 1))
        shares.append(len(set(true) & set(peers.values())) / len(true))
    assert len(found) == len(filers) and np.mean(shares) >= recall


def test_peers_of_equal_companies(spark):
    """Made-up companies: many equal ones, one alone, one without amounts."""
    rows = [(k, k, 2020, [("a", 10), ("b", 1000)]) for k in range(40)] + [(50, 50, 2020, [("a", 1000), ("b", 10)]), (51, 51, 2020, [("a", None)])]
    profiles = SC.company_profiles(spark.createDataFrame(rows, SCHEMA))
    leaves = SC.divide_into_leaves(profiles, trees=2, leaf=8).groupBy("tree", "node").count().collect()
    assert max(r["count"] for r in leaves) <= 10
    first = SC.similar_companies(profiles, peers=3).where("filer = 5").orderBy("rank").collect()
    assert [r.peer for r in first] == [0, 1, 2]
    assert SC.similar_companies(profiles.limit(0)).count() == SC.similar_companies(profiles.limit(1)).count() == 0
