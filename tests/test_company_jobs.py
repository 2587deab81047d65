"""Jobs about companies over time, against their reference SQL and by hand."""

from __future__ import annotations

import bisect
import datetime
import glob

import pyarrow.parquet as pq
import pytest

from ledgerspark.operators.companies import concept_units_by_filer, facts_as_of
from ledgerspark.operators.statements import flatten_statements
from ledgerspark.sources.clustered_items import files_to_open, items_per_file, write_clustered_items
from ledgerspark.plans.statement_jobs import FLATTEN_STATEMENTS_SQL


def test_values_of_a_clustered_file_are_counted_without_sorting_its_items(spark, scratch_dir):
    rows = [("a.json", "AAA", "bs", "Cash", None, None, "1"), ("b.json", "BBB", "bs", "Cash", None, None, "2"),
            ("c.json", None, "bs", None, None, None, "3")]
    items = spark.createDataFrame(rows, "location string, symbol string, statement string, concept string, label string, unit string, value string")
    write_clustered_items(items, f"{scratch_dir}/items", files=1)
    counted = items_per_file(spark.read.parquet(f"{scratch_dir}/items"), "concept")
    assert [(r.value, r.n) for r in counted.collect()] == [("Cash", 2)]
    assert "Sort" not in counted._jdf.queryExecution().executedPlan().toString()
    found = files_to_open(spark, f"{scratch_dir}/items").collect()
    assert sorted(map(tuple, found)) == [("concept", "Cash", 2, 1), ("symbol", "AAA", 1, 1), ("symbol", "BBB", 1, 1)]


def test_facts_as_of_odd_rows(spark):
    one, two = "p/0000000001-a.json", "p/0000000002-b.json"
    rows = [
        (one, "2020-03-31", "bs", "Cash", 5, "2020-05-01 10:00:00"), (one, "2020-03-31", "bs", "Cash", 5, "2020-05-01 10:00:00"),
        (one, "2020-03-31", "bs", "Cash", 7, "2020-05-01 10:00:00"), (one, "2020-06-30", "bs", "Debt", 1, "2020-08-01 23:59:59"),
        (one, "2019-12-31", "bs", "Cash", 9, "2020-09-01 00:00:00"), (two, "2020-03-31", "bs", "Cash", 2, "2020-06-01 00:00:00"),
        ("p/unnamed.json", "2020-03-31", "bs", "Cash", 3, "2020-05-02 10:00:00"), (None, "2020-03-31", "bs", "Cash", 3, "2020-05-02 10:00:00"),
        (one, None, "bs", "Cash", 3, "2020-05-03 10:00:00"), (one, "2020-03-31", "bs", None, 3, "2020-05-04 10:00:00"),
        (one, "2020-03-31", "bs", "Cash", None, "2020-05-05 10:00:00"), (one, "2020-03-31", "bs", "Cash", 3, "yesterday"),
    ]
    numeric = spark.createDataFrame(rows, "location string, end_date string, statement string, concept string, amount int, filed string")
    found = facts_as_of(numeric.selectExpr("* except (end_date, amount)", "date(end_date) as end_date", "cast(amount as decimal(38,6)) as amount"))
    day = datetime.date
    assert sorted((r.filer[-1], r.day, r.concept, r.end_date, int(r.amount), r.carried) for r in found.collect()) == [
        ("1", day(2020, 5, 1), "Cash", day(2020, 3, 31), 7, False), ("1", day(2020, 8, 1), "Cash", day(2020, 3, 31), 7, True),
        ("1", day(2020, 8, 1), "Debt", day(2020, 6, 30), 1, False), ("1", day(2020, 9, 1), "Cash", day(2020, 3, 31), 7, True),
        ("1", day(2020, 9, 1), "Debt", day(2020, 6, 30), 1, True), ("2", day(2020, 6, 1), "Cash", day(2020, 3, 31), 2, False),
    ]


def test_units_by_filer_odd_rows(spark):
    a, b = "p/0000000001-a.json", "p/0000000002-b.json"
    rows = [
        (a, "Cash", 2019, 4, "USD"), (a, "Cash", 2019, 4, " usd "), (a, "Cash", 2019, 4, "USD"), (a, "Cash", 2020, 1, "shares"),
        (a, "Cash", 2020, 1, "usd"), (a, "Cash", 2020, 3, "Usd"), (a, "Cash", 2020, 4, None), (a, "cash", 2020, 1, ""),
        (a, None, 2020, 1, "usd"), (a, "Debt", None, None, "usd"), (b, "Cash", 2020, 1, "eur"), (b, "Cash", 2020, 2, "eur"),
        ("p/unnamed.json", "Cash", 2020, 1, "usd"), (None, "Cash", 2020, 1, "usd"),
    ]
    items = spark.createDataFrame(rows, "location string, concept string, year int, quarter int, unit string")
    found = concept_units_by_filer(items)
    assert sorted((r[0][-1], *r[1:]) for r in found.collect()) == [
        ("1", "Cash", ["shares", "usd"], 2, 2020, 3), ("1", "cash", [""], 0, None, None), ("2", "Cash", ["eur"], 0, None, None),
    ]
    assert concept_units_by_filer(items.limit(0)).isEmpty()
    # One order serves all steps: an aggregation of unit lists would sort its rows once more in each task.
    steps = concept_units_by_filer(items)._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Sort [") == 1 and "Aggregate" not in steps
