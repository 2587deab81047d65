"""Approximate and learned results checked against exact computations."""

from __future__ import annotations

import pytest

from ledgerspark.plans import catalog_jobs as CJ
from ledgerspark.plans.reference_sql import CATALOG_CTE, ITEMS_CTE
from ledgerspark.plans import statement_jobs as SJ

from .compare import duck
from .conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_tickers_within_five_percent(spark, scale):
    got = {(r.year, r.quarter): (r.approx_tickers, r.files) for r in CJ.approx_distinct_tickers_by_period(spark, tables(scale)).collect()}
    sql = "WITH " + CATALOG_CTE + """
      SELECT year, quarter, count(DISTINCT ticker) AS t, count(*) AS f FROM catalog GROUP BY ALL"""
    exact = {(y, q): (t, f) for y, q, t, f in duck(tables(scale)).sql(sql).fetchall()}
    assert got.keys() == exact.keys()
    for k, (t, f) in exact.items():
        assert got[k][1] == f
        assert abs(got[k][0] - t) <= 0.05 * t


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_tickers_within_five_percent_of_either(spark, scale):
    got = {tuple(r)[:4]: (r.shared, r.either) for r in CJ.shared_tickers_between_periods(spark, tables(scale)).collect()}
    sql = "WITH " + CATALOG_CTE + """
      SELECT year, quarter, list(DISTINCT ticker) AS t FROM catalog WHERE ticker IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    periods = [(y, q, set(t)) for y, q, t in duck(tables(scale)).sql(sql).fetchall()]
    exact = {(*a[:2], *b[:2]): (len(a[2] & b[2]), len(a[2] | b[2])) for k, a in enumerate(periods) for b in periods[k + 1 :]}
    assert got.keys() == exact.keys()
    for pair, (shared, either) in exact.items():
        assert abs(got[pair][0] - shared) <= 0.05 * either and abs(got[pair][1] - either) <= 0.05 * either


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approx_quantiles_within_rank_bound(spark, scale):
    got = {r.concept: r for r in SJ.approx_concept_value_quantiles(spark, tables(scale)).collect()}
    sql = "WITH " + ITEMS_CTE + """
      SELECT concept, list_sort(list(CAST(amount AS DOUBLE))) AS a FROM numeric_items
      WHERE concept IS NOT NULL AND amount IS NOT NULL GROUP BY concept"""
    exact = dict(duck(tables(scale)).sql(sql).fetchall())
    assert got.keys() == exact.keys()
    for concept, amounts in exact.items():
        n = len(amounts)
        r = got[concept]
        assert r.items == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i + 1 for i, a in enumerate(amounts) if abs(a - value) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, concept


def test_profile_clusters_cover_every_ticker(spark):
    clusters = SJ.company_profile_clusters(spark, tables("sf0.01")).collect()
    sql = "WITH " + ITEMS_CTE + " SELECT count(DISTINCT symbol) FROM items WHERE symbol IS NOT NULL AND concept IS NOT NULL"
    assert len(clusters) == duck(tables("sf0.01")).sql(sql).fetchall()[0][0]
    assert len({r.ticker for r in clusters}) == len(clusters)


def test_anomaly_scores_match_history_statistics(spark):
    scores = SJ.value_anomaly_scores(spark, tables("sf0.01"))
    rows = scores.where("score IS NOT NULL").limit(50).collect()
    assert rows
    for r in rows:
        assert r.history >= 3 and r.hist_std > 0
        assert abs((float(r.amount) - r.hist_mean) / r.hist_std - r.score) < 1e-6

