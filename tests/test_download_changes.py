"""Changes between an archive and its later download, on made-up filings."""

import datetime as dt
import json
from decimal import Decimal

from ledgerspark.operators.download_changes import download_changes

SCHEMA = "path string, is_dir boolean, length long, modified timestamp, content string"


def archive(spark, filings):
    texts = {name: json.dumps({"symbol": "A", "data": {"bs": items}}) if items else "" for name, items in filings.items()}
    return spark.createDataFrame([(f"2020.QTR1/{n}.json", False, len(t), dt.datetime(2020, 2, 1), t) for n, t in texts.items()], SCHEMA)


def item(concept, value, unit="usd"):
    return {"concept": concept, "label": "x", "unit": unit, "value": value}


def test_only_real_changes_are_listed(spark):
    before = archive(spark, {
        "same": [item("a", "1500"), item("b", 2, None)], "fixed": [item("a", "1"), item("a", "2"), item("b", "5")],
        "gone": [item("a", "7")], "untouched": [item("a", "9")], "small": [item("a", "0.0004"), item("b", "1200")],
    })
    after = archive(spark, {
        "same": [item("b", "2.0", None), item("a", "1.5", " Thousand USD ")], "fixed": [item("a", "2"), item("a", "3"), item("c", "N/A"), item("b", "5.0")],
        "gone": [], "new": [item("a", "4", "shares"), item("b", "9e31", "thousand usd")],
        "small": [item("a", "0.0000004", "thousand usd"), item("b", "12e-1", "thousand usd")],
    })
    found = {(r.location[10:-5], r.concept, r.unit): (r.change, r.before, r.after) for r in download_changes(before, after).collect()}
    assert found == {
        ("fixed", "a", "usd"): ("changed", [Decimal(1), Decimal(2)], [Decimal(2), Decimal(3)]),
        ("gone", "a", "usd"): ("removed", [Decimal(7)], []),
        ("new", "a", "shares"): ("added", [], [Decimal(4)]),
    }
