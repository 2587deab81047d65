"""Streaming jobs over made-up archive entries landing in two waves, with a
restart from the checkpoint in between."""

from __future__ import annotations

import datetime as dt
import json

from ledgerspark.sources.archive import ARCHIVE_SCHEMA
from ledgerspark.streaming import landings as LS


def _doc(symbol):
    return json.dumps({"symbol": symbol, "data": {"bs": [{"concept": "c", "label": "l", "unit": "usd", "value": 1.50}]}})


def _entry(path, symbol, landed):
    text = _doc(symbol)
    return (path, False, len(text), landed, text)


D = dt.datetime
FIRST = [
    _entry("2020.QTR1/0000000001-20-1.json", "AAA", D(2020, 2, 1, 10)),
    _entry("2020.QTR1/0000000002-20-2.json", "BBB", D(2020, 2, 1, 23, 59)),
    _entry("2020.QTR1/.hidden.json", "HID", D(2020, 2, 1, 12)),
]
SECOND = [
    _entry("2020.QTR1/0000000001-20-3.json", "AAA", D(2020, 2, 1, 9)),   # lands late, earlier timestamp
    _entry("2020.QTR1/0000000001-20-0.json", "AAA", D(2020, 2, 1, 9)),   # tie on time, smaller location
    _entry("2019.QTR4/0000000003-19-9.json", "CCC", D(2023, 5, 2, 8)),   # years late
]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _two_waves(spark, scratch_dir, start, **kw):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, FIRST, landing)
    start(spark, landing, out, ckpt, **kw)
    start(spark, landing, out, ckpt, **kw)   # a restart with nothing new adds nothing
    _land(spark, SECOND, landing)
    start(spark, landing, out, ckpt, **kw)
    return out


def test_stream_catalog_keeps_each_file_once(spark, scratch_dir):
    out = _two_waves(spark, scratch_dir, LS.stream_catalog)
    rows = spark.read.parquet(out).collect()
    locations = sorted(r.location for r in rows)
    assert locations == sorted(p for p, *_ in FIRST + SECOND if "/." not in p)
    assert {r.location: r.ticker for r in rows}["2019.QTR4/0000000003-19-9.json"] == "CCC"


def test_stream_line_items_keep_value_text(spark, scratch_dir):
    out = _two_waves(spark, scratch_dir, LS.stream_line_items)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 5 and {r.value for r in rows} == {"1.5"}


def test_stream_landings_by_day_counts_late_files(spark, scratch_dir):
    out = _two_waves(spark, scratch_dir, LS.stream_landings_by_day, state_partitions=4)
    got = {(r.day, r.year, r.quarter): r.files for r in LS.read_landings_by_day(spark, out).collect()}
    assert got == {(dt.date(2020, 2, 1), 2020, 1): 4, (dt.date(2023, 5, 2), 2019, 4): 1}


def test_stream_first_filing_per_period_prefers_earliest_then_smallest(spark, scratch_dir):
    out = _two_waves(spark, scratch_dir, LS.stream_first_filing_per_period, state_partitions=4)
    got = {(r.ticker, r.year, r.quarter): r.location for r in LS.read_first_filing_per_period(spark, out).collect()}
    assert got[("AAA", 2020, 1)] == "2020.QTR1/0000000001-20-0.json"
    assert got[("BBB", 2020, 1)] == "2020.QTR1/0000000002-20-2.json"
    assert len(got) == 3


def _filing(path, landed, form="10-K", end="2019-12-31"):
    text = json.dumps({"symbol": "AAA", "endDate": end, "form": form, "data": {}})
    return (path, False, len(text), landed, text)


def test_amendments_are_paired_whichever_file_lands_first(spark, scratch_dir):
    a, b = "2020.QTR1/0000000001-20-", "2020.QTR1/0000000002-20-"
    waves = [
        [_filing(a + "1.json", D(2020, 2, 1)), _filing(b + "2.json", D(2020, 2, 2), "10-K/A"), _filing(a + "3.json", D(2020, 2, 2), "10-Q"),
         _filing(a + "4.json", D(2020, 2, 3), 10), _filing("2020.QTR1/x.json", D(2020, 2, 3)), _filing(a + "5.json", D(2018, 2, 1))],
        [_filing(a + "6.json", D(2020, 3, 1), "10-K/A"), _filing(a + "7.json", D(2020, 3, 1), "10-K/A", "2019-09-30"), _filing(a + "8.json", D(2020, 3, 1), "10-K/a")],
        [_filing(b + "9.json", D(2020, 4, 1)), _filing(a + "1 (1).json", D(2020, 4, 1)), _filing(a + "10.json", D(2020, 4, 2), "10-Q/A")],
        [_filing(b + "11.json", D(2022, 4, 1))],
    ]
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "out", "checkpoint"))
    for wave in waves:
        _land(spark, wave, landing)
        LS.stream_amendments(spark, landing, out, checkpoint, state_partitions=2)
    LS.stream_amendments(spark, landing, out, checkpoint, state_partitions=2)
    rows = sorted((r.amendment, r.original, r.filer, r.paired_at) for r in spark.read.parquet(out).collect())
    assert rows == sorted([
        (a + "6.json", a + "1.json", "0000000001", D(2020, 3, 1)), (a + "6.json", a + "1 (1).json", "0000000001", D(2020, 4, 1)),
        (b + "2.json", b + "9.json", "0000000002", D(2020, 4, 1)), (a + "10.json", a + "3.json", "0000000001", D(2020, 4, 2)),
    ])
