"""Readability agrees with a strict JSON parser on every filing file.

Python's ``json`` module, used per file, is the brute-force reference: a file
is readable when its text parses as exactly one JSON object.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans.tables import archive_entries
from ledgerspark.sources.filings import parsed_filings

from .conftest import tables


def strictly_one_object(text: str | None) -> bool:
    if text is None:
        return False
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_readable_matches_strict_parser(spark, scale):
    rows = parsed_filings(archive_entries(spark, tables(scale)), header_only=True).select(
        "location", "content", "readable", F.col("doc.symbol").alias("symbol")
    ).collect()
    assert rows
    for r in rows:
        assert r.readable == strictly_one_object(r.content), r.location
        if r.readable:
            symbol = json.loads(r.content).get("symbol")
            assert r.symbol == (symbol if isinstance(symbol, str) else None), r.location


def _text(v):
    """A JSON scalar as text: numbers as written (parsed as text), booleans
    as JSON spells them, objects and arrays as null."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return None
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flattened_items_match_a_per_file_parse(spark, scale):
    from ledgerspark.operators.statements import flatten_statements

    entries = archive_entries(spark, tables(scale))
    files = parsed_filings(entries, header_only=True).select("location", "content", "readable").collect()
    expected = set()
    for f in files:
        if not f.readable:
            continue
        doc = json.loads(f.content, parse_float=str, parse_int=str)
        symbol = doc.get("symbol") if isinstance(doc.get("symbol"), str) else None
        data = doc.get("data") if isinstance(doc.get("data"), dict) else {}
        for s in ("bs", "cf", "ic"):
            arr = data.get(s)
            if not isinstance(arr, list):
                continue
            for e in arr:
                e = e if isinstance(e, dict) else {}
                expected.add((f.location, symbol, s) + tuple(_text(e.get(k)) for k in ("concept", "label", "unit", "value")))
    got = [tuple(r) for r in flatten_statements(entries).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
