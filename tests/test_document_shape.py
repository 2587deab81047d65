"""Fields and types of filing documents, against a plain recursive walk."""

from __future__ import annotations

import json
from collections import defaultdict

from ledgerspark.operators.document_shape import document_shape
from ledgerspark.plans.tables import archive_entries
from ledgerspark.sources.filings import readable_filings

from .conftest import tables
from .test_edge_cases import archive, entry


def walk(value, path, found):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    found.add((path, kind))
    if kind == "object":
        for key, member in value.items():
            walk(member, path + "/" + key.replace("~", "~0").replace("/", "~1").replace("[", "~2"), found)
    if kind == "array":
        for element in value:
            walk(element, path + "/[]", found)
    return found


def test_shape_of_the_archive(spark):
    for scale in ("sf0.01", "odd"):
        entries = archive_entries(spark, tables(scale))
        filings, readable, first = defaultdict(int), defaultdict(int), {}
        for r in readable_filings(entries, header_only=True).select("year", "quarter", "content").collect():
            period = (r.year, r.quarter)
            readable[period] += 1
            for at in walk(json.loads(r.content, strict=False), "", set()):
                filings[period, at] += 1
                first[at] = min(first.get(at, period), period)
        expected = {(*period, *at, n, readable[period], first[at] == period) for (period, at), n in filings.items()}
        rows = document_shape(entries).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_odd_documents(spark):
    """All documents are made up for the test."""
    documents = [
        '{"a/b": [1, "x", null, true, [{}]], "c~[": 1, "c~[": "last counts", "n": ' + "9" * 900 + ', "\\ud800": {}}',
        ' {"n": 1e999, "deep": ' + "[" * 300 + "]" * 300 + "} ",
        '{"cut off": ',
        "[]",
    ]
    rows = document_shape(archive(spark, [entry(f"2020.QTR{1 + k // 2}/{k}.json", text) for k, text in enumerate(documents)])).collect()
    assert {r.quarter for r in rows} == {1} and all(r.readable == 2 and r.first_seen for r in rows)
    found = {(r.path, r.type): r.filings for r in rows}
    assert found["", "object"] == found["/n", "number"] == 2 and found["/deep" + "/[]" * 299, "array"] == 1
    shallow = {at for at in found if not at[0].startswith("/deep")}
    assert shallow == {("", "object"), ("/a~1b", "array"), ("/c~0~2", "string"), ("/n", "number"), ("/?", "object"), ("/a~1b/[]/[]", "object")} | {
        ("/a~1b/[]", kind) for kind in ("number", "string", "null", "boolean", "array")
    }
    assert document_shape(archive(spark, [entry("2020.QTR1/a.json", "[")])).count() == 0
