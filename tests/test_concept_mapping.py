"""Similar sets and the mapping of companies' own concepts, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerspark.operators.concept_mapping import map_custom_concepts
from ledgerspark.operators.similar_sets import similar_sets


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_are_those_of_all_pairs(spark, similarity):
    rng = random.Random(3)

    def sets(n):
        # Few frequent and many rare elements.
        return {k: [int(rng.random() ** 3 * 30) for _ in range(rng.randint(0, 9))] + [None] * (k % 2) for k in range(n)}

    left, right = sets(150), sets(120)
    frames = [spark.createDataFrame(list(s.items()), "id int, elements array<int>") for s in (left, right)]
    found = {(r.left_id, r.right_id): (r.common, r.similarity) for r in similar_sets(*frames, similarity).collect()}
    expected = {}
    for i, a in left.items():
        for j, b in right.items():
            a_set, b_set = set(a) - {None}, set(b) - {None}
            common = len(a_set & b_set)
            if common and common >= similarity * len(a_set | b_set):
                expected[i, j] = (common, pytest.approx(common / len(a_set | b_set)))
    assert found == expected and expected


def test_own_concepts_get_the_common_one_with_the_most_similar_labels(spark):
    def items(filer, statement, concept, *labels):
        return [(f"2020.QTR1/{filer:010}-20-{k}.json", statement, concept, label) for k, label in enumerate(labels)]

    rows = []
    for filer in range(1, 7):
        rows += items(filer, "bs", "CashTotal", "Cash on hand, total", "cash on hand TOTAL (1)", "Sales" if filer == 1 else "Cash on hand; total")
        rows += items(filer, "bs", "Inventories", "Inventories")
        rows += items(filer, "ic", "Sales", "Net sales")
    rows += items(1, "bs", "x_Cash", "Cash on hand", "cash ON hand (2)", "Activo") + items(2, "bs", "y_Stock", "Inventories of wine") + items(3, "ic", "z_Cash", "Cash on hand")
    rows += items(4, "bs", "w_Odd", None, "", "123") + items(5, "ic", "v_Sales", "Sales, net") + items(5, "ic", None, "Net sales") + [("2020.QTR1/nameless.json", "ic", "Sales", "Net sales")]
    table = spark.createDataFrame(rows, "location string, statement string, concept string, label string")
    found = {r.concept: (int(r.filer), r.common_concept, round(r.similarity, 2), r.common_filers) for r in map_custom_concepts(table).collect()}
    assert found == {"x_Cash": (1, "CashTotal", 0.75, 6), "v_Sales": (5, "Sales", 1.0, 6)}
    assert map_custom_concepts(table, similarity=0.3).where("concept = 'y_Stock'").first().shared_words == ["inventories"]
    assert map_custom_concepts(table.limit(0)).count() == 0
