"""Whitening, SimHash components and hard negatives against plain numpy and Python on small rows that the tests make up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerspark.llm import hard_negatives, simhash, whitening

from .test_text_jobs import WORDS, words_of

ODD_VECTORS = [None, [], [None, 1.0, 2.0, 3.0], [float("nan"), 1.0, 2.0, 3.0], [float("inf"), 1.0, 2.0, 3.0], [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    """Vectors near a few centres, so that they have close neighbours, with copies."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    found = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 4)) * 0.2
    found[50:80] = found[10]
    return found.tolist()


def fixed(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    return table.select("vec_id", whitening.fixed_point("embedding", 64, 1000).alias("vector"), "whitened")


def test_whitening(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + k, v, None) for k, v in enumerate(ODD_VECTORS)] + [(None, vectors[0], None)]
    found = whitening.whiten(fixed(spark, rows).repartition(3), components=3).toPandas().sort_values("vec_id")
    assert len(found) == 401
    x = np.floor(np.array([*vectors, vectors[0]]) * 64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    whitened = np.stack(found.whitened)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9) and found.identity_error.max() < 1e-9
    assert np.allclose(found.explained.iloc[0], values[::-1][:3] / values.sum())
    assert found.deviation.tolist() == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_whitening_of_vectors_that_hardly_vary(spark):
    flat = whitening.whiten(fixed(spark, [(1, [1.0, 2.0], None), (2, [1.0, 3.0], None)])).collect()
    assert sorted(r.whitened for r in flat) == [[-1.0, None], [1.0, None]] or sorted(r.whitened[0] for r in flat) == pytest.approx([-1, 1])
    assert all(r.whitened[1] is None and r.explained == pytest.approx([1, 0]) and r.identity_error < 1e-9 for r in flat)
    assert whitening.whiten(fixed(spark, [(1, [1.0], None)])).collect()[0].whitened == [None]
    assert whitening.whiten(fixed(spark, [(1, None, None)])).count() == whitening.whiten(fixed(spark, [])).count() == 0


def test_eigenvectors_of_close_and_equal_eigenvalues():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(4):
        turn = turn @ (3 * np.eye(12) - turn.T @ turn) / 2
    expected = np.array([5, 5, 5, 3 + 1e-7, 3, 3 - 1e-9, 1, 0.5, 0.5 - 1e-12, 1e-3, 1e-8, 0])
    matrix = (turn * expected) @ turn.T
    values, axes = whitening.eigenvectors(matrix)
    assert np.abs(values - expected).max() < 1e-15 * 12
    assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-15 * 4
    assert np.abs((matrix @ axes - axes * values).astype(float)).max() < 1e-14
    # The vectors of well-known eigenvalues are right to double precision, those of close ones nearly so.
    assert np.abs(np.abs((turn[:, [6, 9]] * axes[:, [6, 9]]).sum(axis=0)) - 1).max() < 1e-15 * 4
    assert np.abs(np.abs((turn[:, 3:6] * axes[:, 3:6]).sum(axis=0)) - 1).max() < 1e-9


def simhash_of(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_of(prints):
    """Least id that links of at most three differing bits lead to, by comparing all pairs."""
    label = {i: i for i in prints}
    while True:
        after = {i: min(label[j] for j, other in prints.items() if (p ^ other).bit_count() <= 3) for i, p in prints.items()}
        if after == label:
            return label
        label = after


def test_similar_documents(spark):
    rng = random.Random(2)
    texts = {k: " ".join(rng.choice(WORDS) for _ in range(400)) for k in range(30)}
    for k in range(30, 90):
        words = texts[k % 7].split()
        words[rng.randrange(400)] = "Edited"
        texts[k] = "\n\t".join(words)
    texts |= {100: None, 101: "", 102: " \n ", 103: "One", 104: "ONE", 105: "two words", 106: "Ünïcode — Wörds 漢字 " * 3, 107: texts[3], 108: "spam " * 200_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string").repartition(4)
    prints = {i: simhash_of(t) for i, t in texts.items() if i != 108} | {108: simhash_of("spam spam spam")}
    expected = {i: (prints[i], label) for i, label in components_of(prints).items()}
    assert len(set(components_of(prints).values())) < 60
    for size in (simhash.TRIE_SIZE, 5):
        found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.similar_documents(docs, size).collect()}
        assert found == expected
    assert simhash.similar_documents(docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "d e f g"), (4, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.similar_documents(unnamed).collect()) == [(0, 0), (0, 4), (4, 4)]


def test_tries_find_all_close_pairs():
    rng = np.random.default_rng(4)
    groups = []
    for _ in range(20):
        flips = np.uint64(1) << rng.integers(0, 64, (60, 4)).astype(np.uint64)
        groups.append(np.unique(rng.integers(0, 2**63, 2).astype(np.uint64)[0] ^ np.bitwise_or.reduce(flips, axis=1)))
    first = np.append(0, np.cumsum([len(g) for g in groups]))
    a, b = simhash.close_pairs(np.concatenate(groups), first)
    found = {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist(), strict=True)}
    expected = {
        (start + i, start + j) for start, g in zip(first.tolist(), groups) for i in range(len(g)) for j in range(i + 1, len(g)) if int(g[i] ^ g[j]).bit_count() <= 3
    }
    assert len(found) == len(a) and found == expected and expected


def mined(rows, positives=5, negatives=10):
    """Hard negatives by scoring all pairs."""
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other, strict=True)), i, other_label) for i, other_label, other in rows if i != anchor)
        for p_score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            out |= {(anchor, positive, rank, i, -p_score, -score) for rank, (score, i, _) in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize("rows_per_part, per_block", [(1 << 16, 1 << 10), (90, 7)])
def test_hard_negatives(spark, vectors, monkeypatch, rows_per_part, per_block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_PART", rows_per_part)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
    labels = [i % 3 if i else 9 for i in range(len(vectors))]
    rows = [(i, label, v, 1) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(1000 + 10 * k, 1, v, 1) for k, v in enumerate(ODD_VECTORS)] + [(2000, None, vectors[0], 1), (None, 1, vectors[0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, part int")
    table = table.select("vec_id", "label", hard_negatives.whole_steps("embedding", 100).alias("vector"), "part").repartition(3)
    found = {tuple(map(int, r)) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()}
    whole = [(i, label, np.floor(np.array(v) * 100).astype(int).tolist()) for i, label, v, _ in rows]
    assert found == mined(whole) and len(found) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_spare_most_scores_of_close_anchors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16)) * 100
    anchors, rows = (np.floor(np.repeat(centres, n, axis=0) + rng.normal(size=(20 * n, 16))) for n in (10, 100))
    tree, asked = hard_negatives.grow_tree(anchors), defaultdict(int)
    exact = anchors @ rows.T

    def matters(which, least, most):
        assert (least <= exact[which]).all() and (exact[which] <= most).all()
        wanted = most >= 100_000
        asked["scored"] += wanted.sum()
        return wanted

    scores = hard_negatives.scores_in_reach(anchors, tree, rows, matters)
    assert ((scores == exact) | ((scores == -np.inf) & (exact < 100_000))).all()
    assert 0 < asked["scored"] < 0.3 * exact.size
