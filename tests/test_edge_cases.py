"""Edge cases on small archives built in the tests.

All documents, tickers and paths below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import filing_json as J
from ledgerspark.operators import catalog as C
from ledgerspark.operators import statements as ST
from ledgerspark.sources import catalog_store as S
from ledgerspark.sources.archive import ARCHIVE_SCHEMA
from ledgerspark.sources.filings import extract_tickers, scan_filings

T0 = dt.datetime(2020, 2, 1, 12, 0, 0)

SAMPLE = {
    "symbol": "AAA", "year": "2019", "startDate": "2019-10-01", "endDate": "2019-12-31",
    "data": {
        "bs": [
            {"concept": "Assets", "label": "Total assets", "unit": "usd", "value": 5000},
            {"concept": "Assets", "label": "Total assets", "unit": "usd", "value": 5000},
            {"concept": "Assets", "label": "Total assets", "unit": "usd", "value": 4200},
        ],
        "cf": [],
        "ic": [
            {"concept": "EPS", "label": "Earnings per share", "unit": "usd/share", "value": 1.25},
            {"concept": "Other", "label": "Other income", "unit": "usd", "value": "N/A"},
        ],
    },
}

# Raw texts: numbers are spliced in as written so their text can be checked.
NUMBERS = (
    '{"symbol": "NUM", "data": {"bs": [{"concept": "c", "value": 1}, {"concept": "c", "value": 1.0},'
    ' {"concept": "c", "value": 9007199254740993}, {"concept": "c", "value": "N/A"},'
    ' {"concept": "c", "value": 1e5}, {"concept": "c", "value": 12345678.50}, null]}}'
)


def entry(path, content=None, is_dir=False, modified=T0):
    length = 4096 if is_dir else len((content or "").encode("utf-8"))
    return (path, is_dir, length, modified, None if is_dir else content)


def archive(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def doc(**over):
    d = json.loads(json.dumps(SAMPLE))
    d.update(over)
    return json.dumps(d, indent=2)


@pytest.fixture()
def dirty(spark):
    rows = [
        entry("2020.QTR1", is_dir=True),
        entry("2020.QTR1/a.json", doc()),
        entry("2020.QTR1/B.json", doc(symbol="BBB")),
        entry("2020.QTR1/num.json", NUMBERS),
        entry("2020.QTR1/trailing.json", doc(symbol="TRL") + "\n%% end of document\n"),
        entry("2020.QTR1/bracket.json", doc(symbol="BRK") + "]"),
        entry("2020.QTR1/array.json", "[" + doc(symbol="ARR") + "]"),
        entry("2020.QTR1/empty-array.json", "[]"),
        entry("2020.QTR1/blank.json", " \n\t\n"),
        entry("2020.QTR1/truncated.json", doc(symbol="TRU")[:40]),
        entry("2020.QTR1/nosymbol.json", json.dumps({"year": 2020, "data": {}})),
        entry("2020.QTR1/numsymbol.json", json.dumps({"symbol": 5, "data": {"bs": None}})),
        entry("2020.QTR1/objstatement.json", json.dumps({"symbol": "OBJ", "data": {"bs": {"x": 1}, "ic": []}})),
        entry("2020.QTR1/padded.txt", "  " + doc(symbol=" pad ") + "\n\n"),
        entry("2020.QTR1/.hidden.json", doc(symbol="HID")),
        entry("2020.QTR1/_meta.json", doc(symbol="META")),
        entry("2020.QTR1/zero.json", ""),
        entry("2020.QTR1/sub", is_dir=True),
        entry("2020.QTR1/sub/deep.json", doc(symbol="DEEP")),
        entry("2019_QTR3", is_dir=True),
        entry("2019_QTR3/x.json", doc(symbol="UND")),
        entry("2020.QTR5", is_dir=True),
        entry("2020.QTR5/y.json", doc(symbol="Q5")),
        entry("notes", is_dir=True),
        entry("notes/z.json", doc(symbol="NOTE")),
        entry("root.json", doc(symbol="ROOT")),
        entry("2012.QTR4", is_dir=True),
    ]
    return archive(spark, rows)


def as_dict(df, key="location"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_catalog_keeps_only_filing_files_and_numbers_them_in_binary_order(spark, dirty):
    cat = as_dict(C.catalog_frame(dirty))
    assert "2020.QTR1/sub/deep.json" not in cat
    assert "2020.QTR1/.hidden.json" not in cat and "2020.QTR1/_meta.json" not in cat
    assert "2020.QTR1/zero.json" not in cat and "root.json" not in cat
    assert "2020.QTR5/y.json" not in cat and "notes/z.json" not in cat
    assert cat["2019_QTR3/x.json"]["year"] == 2019 and cat["2019_QTR3/x.json"]["quarter"] == 3
    q1 = sorted((r["json_id"], loc) for loc, r in cat.items() if loc.startswith("2020.QTR1/"))
    assert [i for i, _ in q1] == list(range(len(q1)))
    assert [loc for _, loc in q1] == sorted(loc for _, loc in q1)
    assert q1[0][1] == "2020.QTR1/B.json"  # upper case sorts before lower case in binary order


def test_tickers_null_for_unreadable_and_non_string_symbols(spark, dirty):
    t = {k: v["ticker"] for k, v in as_dict(extract_tickers(dirty)).items()}
    assert t["2020.QTR1/a.json"] == "AAA"
    assert t["2020.QTR1/padded.txt"] == " pad "
    for name in ["trailing", "bracket", "array", "empty-array", "blank", "truncated", "nosymbol", "numsymbol"]:
        assert t[f"2020.QTR1/{name}.json"] is None, name
    assert t["2020.QTR1/objstatement.json"] == "OBJ"


def test_sample_filing_statements(spark, dirty):
    items = ST.flatten_statements(dirty).where(F.col("location") == "2020.QTR1/a.json")
    counts = {r.statement: r["count"] for r in items.groupBy("statement").count().collect()}
    assert counts == {"bs": 2, "ic": 2}


def test_values_keep_their_written_text(spark, dirty):
    items = ST.flatten_statements(dirty).where(F.col("location") == "2020.QTR1/num.json").collect()
    values = sorted((r.value for r in items), key=str)
    assert values == sorted([None, "1", "1.0", "9007199254740993", "N/A", "1e5", "12345678.50"], key=str)
    nulls = [r for r in items if r.value is None]
    assert nulls[0].concept is None and nulls[0].label is None


def test_amounts(spark, dirty):
    rows = ST.numeric_line_values(dirty).where(F.col("location") == "2020.QTR1/num.json").collect()
    amount = {r.value: r.amount for r in rows}
    assert float(amount["1"]) == float(amount["1.0"]) == 1.0
    assert float(amount["1e5"]) == 100000.0
    assert amount["N/A"] is None
    assert str(amount["9007199254740993"]).startswith("9007199254740993")


def test_statement_given_as_object(spark, dirty):
    scan = as_dict(scan_filings(dirty))
    row = scan["2020.QTR1/objstatement.json"]
    assert row["symbol"] == "OBJ" and row["bs"] is None and row["ic"] == []
    assert row["corrupt_record"] is not None
    assert scan["2020.QTR1/a.json"]["corrupt_record"] is None
    assert scan["2020.QTR1/trailing.json"]["symbol"] is None
    assert scan["2020.QTR1/trailing.json"]["corrupt_record"].endswith("%% end of document\n")
    assert scan["2020.QTR1/numsymbol.json"]["symbol"] == "5"
    presence = as_dict(ST.statement_presence(dirty))
    assert presence["2020.QTR1/objstatement.json"]["bs_state"] == "not_array"
    assert presence["2020.QTR1/objstatement.json"]["cf_state"] == "missing"
    assert presence["2020.QTR1/objstatement.json"]["ic_state"] == "empty"
    assert presence["2020.QTR1/numsymbol.json"]["bs_state"] == "null"
    assert presence["2020.QTR1/num.json"]["null_elements"] == 1


def test_dates_and_years(spark):
    cases = [
        ("2020-02-30", " 2020 ", None, 2020),
        ("2020-3-1", "2020.0", None, None),
        ("2020-03-31 00:00:00", "FY20", None, None),
        ("2020-03-31", "2020", dt.date(2020, 3, 31), 2020),
    ]
    rows = [
        entry(f"2020.QTR2/{i}.json", json.dumps({"symbol": "D", "year": y, "startDate": d, "endDate": d}))
        for i, (d, y, _, _) in enumerate(cases)
    ]
    got = as_dict(ST.filing_headers(archive(spark, rows)))
    for i, (_, _, date, year) in enumerate(cases):
        r = got[f"2020.QTR2/{i}.json"]
        assert r["end_date"] == date and r["report_year"] == year


def test_ordinals_do_not_depend_on_partitioning(spark):
    rows = [entry(f"2021.QTR{1 + i % 2}/{i:05d}-{'x' * (i % 7)}.json", json.dumps({"symbol": f"S{i % 5}"})) for i in range(300)]
    entries = archive(spark, rows)
    from ledgerspark.operators.ordinals import ordinals_within_groups

    base = None
    for n in (1, 3, 17):
        got = sorted(
            (r.location, r.json_id)
            for r in ordinals_within_groups(
                entries.select(F.col("path").alias("location"), F.substring("path", 9, 1).alias("q")), ["q"], "location",
                partitions=n,
            ).collect()
        )
        base = base or got
        assert got == base
    per_q = {}
    for loc, j in base:
        per_q.setdefault(loc[8], []).append(j)
    assert all(sorted(v) == list(range(len(v))) for v in per_q.values())


def test_build_catalog_skips_when_complete_and_rebuilds_when_interrupted(spark, dirty, scratch_dir):
    from ledgerspark.sources import fs

    root = f"{scratch_dir}/store"
    first = S.build_catalog(C.catalog_frame(dirty), root)
    n = first.count()
    assert S.build_is_complete(spark, root)
    again = S.build_catalog(C.catalog_frame(dirty).limit(1), root)
    assert again.count() == n
    # an interrupted run leaves the consolidated catalog without its marker
    (spark.createDataFrame([], S.CATALOG_SCHEMA).write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(S.consolidated_path(root)))
    assert not fs.exists(spark, S.consolidated_path(root) + "/_SUCCESS")
    rebuilt = S.build_catalog(C.catalog_frame(dirty), root)
    assert rebuilt.count() == n


def test_each_period_is_stored_in_few_files(spark, scratch_dir):
    rows = archive(spark, [entry(f"201{year}.QTR{quarter}/{k}.json", doc()) for year in range(3) for quarter in (1, 2) for k in range(20)])
    S.write_period_catalogs(C.catalog_frame(rows.repartition(12)), scratch_dir)
    stored = spark.read.parquet(S.periods_path(scratch_dir))
    assert len(stored.inputFiles()) == 6 and stored.count() == 120


def test_merge_replaces_store_with_fresh_catalog(spark, dirty, scratch_dir):
    from ledgerspark.operators.merge import merge_into_store
    from ledgerspark.sources.versions import read_version

    fresh = C.catalog_frame(dirty)
    stored = fresh.where(F.col("json_id") != 0).unionByName(
        spark.createDataFrame([(0, "OLD", 2018, 1, "2018.QTR1/gone.json")], S.CATALOG_SCHEMA)
    ).withColumn("ticker", F.when(F.col("location") == "2020.QTR1/a.json", F.lit("AAX")).otherwise(F.col("ticker")))
    changes = {r.location: r.change for r in merge_into_store(stored, fresh, f"{scratch_dir}/v").collect()}
    assert changes["2018.QTR1/gone.json"] == "delete"
    assert changes["2020.QTR1/a.json"] == "update"
    assert "insert" in changes.values()
    live = sorted(tuple(r) for r in read_version(spark, f"{scratch_dir}/v").collect())
    assert live == sorted(tuple(r) for r in fresh.collect())


def test_csv_lines_parse_like_a_csv_reader(spark):
    import csv
    import io

    # made-up export lines with the dirt that real exports show
    files = {
        "e/1.csv": ["json_id,ticker,year,quarter,location", '0,"A,B",2020,1,x\r', "1,,2020,1,y", '2,"",2020.0,Q3,z',
                    "", "3,\" Q\"\"X \",2020,2,w", "4,short,2020", "5,E,2020,2,v"],
        "e/2.csv": ["ticker,year,quarter", "F,2019,4", "F,2019,4", "G,x,1"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    from ledgerspark.sources.catalog_csv import parse_catalog_lines

    got = sorted(tuple(r) for r in parse_catalog_lines(spark.createDataFrame(rows, "file string, line_no long, line string")).collect())

    def as_int(v):
        return int(v) if v is not None and v.lstrip("+-").isdigit() else None

    expected = []
    for f, lines in files.items():
        header = next(csv.reader([lines[0]]))
        for i, line in enumerate(lines[1:], start=2):
            line = line[:-1] if line.endswith("\r") else line
            if not line.strip():
                continue
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != len(header):
                continue
            quoted = [p.startswith('"') for p in next(csv.reader(io.StringIO(line), quoting=csv.QUOTE_NONE))]
            rec = {h: (v if (v != "" or q) else None) for h, v, q in zip(header, fields, quoted)}
            expected.append((f, i, as_int(rec.get("json_id")), rec.get("ticker"), as_int(rec.get("year")),
                             as_int(rec.get("quarter")), rec.get("location")))
    assert got == sorted(expected)


def test_sample_is_reproducible_and_bernoulli_sized(spark):
    rows = [(i, f"T{i % 13}", 2020, 1, f"2020.QTR1/{i:06d}.json") for i in range(20000)]
    cat = spark.createDataFrame(rows, S.CATALOG_SCHEMA)
    a = sorted(r.location for r in C.sample_filings(cat, 0.05, 7).collect())
    b = sorted(r.location for r in C.sample_filings(cat.repartition(5), 0.05, 7).collect())
    assert a == b
    n, f = 20000, 0.05
    assert abs(len(a) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1


def test_identity_groups_match_union_find(spark):
    from ledgerspark.operators.identity import filer_identity_groups

    # made-up filers renaming tickers; the chain links three filers through shared tickers
    pairs = [("0000000001", "AAA"), ("0000000001", "AAB"), ("0000000002", "AAB"), ("0000000002", "ZZZ"),
             ("0000000003", "ZZZ"), ("0000000004", "MMM"), ("0000000005", "QQQ"), ("0000000005", "qqq")]
    rows = [(i, t, 2020, 1, f"2020.QTR1/{f}-20-{i:05d}.json") for i, (f, t) in enumerate(pairs)]
    rows += [(99, "   ", 2020, 1, "2020.QTR1/0000000009-20-00099.json"), (98, "NOF", 2020, 1, "2020.QTR1/nofiler.json")]
    got = {r.ticker: (r.group, r.tickers, r.filers) for r in filer_identity_groups(spark.createDataFrame(rows, S.CATALOG_SCHEMA)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for f, t in pairs:
        parent[find(("f", f))] = find(("t", t))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    expected = {}
    for members in comps.values():
        tickers = sorted(n[1] for n in members if n[0] == "t")
        filers = [n for n in members if n[0] == "f"]
        for t in tickers:
            expected[t] = (tickers[0], len(tickers), len(filers))
    assert got == expected


def test_files_are_numbered_in_path_order(spark):
    from ledgerspark.plans.tables import archive_entries

    from .conftest import tables

    found, expected = C.catalog_frame(archive_entries(spark, tables("sf0.01"))).collect(), {}
    for r in sorted(found, key=lambda r: r.location.encode()):
        assert r.json_id == expected.setdefault((r.year, r.quarter), 0)
        expected[r.year, r.quarter] += 1
    assert found


def test_a_separator_does_not_name_a_period(spark):
    entries = archive(spark, [entry("2020/QTR1/x.json", doc(symbol="NO")), entry("2020.QTR1/a.json", doc(symbol="YES")), entry("2019.QTR4/b.json", doc(symbol="OLD"))])
    assert [(r.ticker, r.year, r.quarter) for r in C.catalog_frame(entries).orderBy("ticker").collect()] == [("OLD", 2019, 4), ("YES", 2020, 1)]
    assert [r.ticker for r in C.catalog_frame(C.entries_of_periods(entries, descending=False, skip=0, take=1)).collect()] == ["OLD"]


def test_a_rebuild_drops_periods_that_left_the_archive(spark, scratch_dir):
    old, new = entry("2013.QTR1/a.json", doc(symbol="A")), entry("2020.QTR1/b.json", doc(symbol="B"))
    S.write_period_catalogs(C.catalog_frame(archive(spark, [old, new])), f"{scratch_dir}/store")
    rebuilt = S.build_catalog(C.catalog_frame(archive(spark, [new])), f"{scratch_dir}/store")
    assert [r.ticker for r in rebuilt.collect()] == ["B"]


def test_only_strict_json_is_readable(spark):
    # made-up texts: quotes of the wrong kind, a raw line break inside a string, two good ones
    texts = ["{'symbol':'SQ'}", '{"symbol":"a\nb"}', '{"symbol":"A"}', ' {"symbol":null} ']
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r.ok for r in df.select("k", J.is_single_json_object("t").alias("ok")).orderBy("k").collect()] == [False, False, True, True]


def test_a_string_is_not_a_statement(spark):
    text = '{"symbol":"A","data":{"bs":"[1]","cf":"[]","ic":[]}}'
    row = ST.statement_presence(archive(spark, [entry("2020.QTR1/a.json", text)])).first()
    assert (row.bs_state, row.cf_state, row.ic_state) == ("not_array", "not_array", "empty")


def test_a_trailing_line_break_is_no_part_of_a_number(spark):
    from ledgerspark.functions.values import report_year

    df = spark.createDataFrame([("2020\n",), (" 2020 ",)], "t string")
    assert [r.y for r in df.select(report_year("t").alias("y")).collect()] == [None, 2020]


def test_a_mixed_statement_keeps_its_items(spark):
    text = '{"symbol":"A","data":{"bs":[5,{"concept":"c","value":1.50},null,"x",{"concept":"d","value":{}}],"cf":[{"concept":"e"}]}}'
    rows = ST.flatten_statements(archive(spark, [entry("2020.QTR1/a.json", text)])).collect()
    assert {(r.statement, r.concept, r.value) for r in rows} == {
        ("bs", "c", "1.50"), ("bs", "d", None), ("bs", None, None), ("cf", "e", None),
    }


def test_resume_rewrites_only_incomplete_periods(spark, scratch_dir):
    import os

    # made-up archive: four periods of three filings each
    rows = []
    for q in range(1, 5):
        rows.append(entry(f"2021.QTR{q}", is_dir=True))
        for i in range(3):
            rows.append(entry(f"2021.QTR{q}/{q}{i}.json", doc(symbol=f"T{i}")))
    entries = archive(spark, rows)
    cat = C.catalog_frame(entries)
    root = f"{scratch_dir}/store"
    S.write_period_catalogs(cat.where("quarter <= 2"), root)
    done_dir = S.period_folder(root, 2021, 1)
    before = {f: os.path.getmtime(os.path.join(done_dir, f)) for f in os.listdir(done_dir)}
    stale = spark.createDataFrame([(7, "STALE", 2021, 3, "2021.QTR3/old.json")], S.CATALOG_SCHEMA)
    cat.where("quarter = 3 AND json_id = 0").unionByName(stale).write.mode("append").partitionBy("year", "quarter").parquet(
        S.periods_path(root)
    )
    assert S.completed_periods(spark, root) == [(2021, 1), (2021, 2)]
    # A finished period isn't parsed again, so changes of its documents don't show.
    changed = archive(spark, [r if r[0][8] != "1" or r[1] else entry(r[0], doc(symbol="LATER")) for r in rows])
    resumed = sorted(tuple(r) for r in C.resume_catalog_build(changed, root).collect())
    assert resumed == sorted(tuple(r) for r in cat.collect())
    assert {f: os.path.getmtime(os.path.join(done_dir, f)) for f in os.listdir(done_dir)} == before
    assert S.completed_periods(spark, root) == [(2021, q) for q in range(1, 5)]
    again = sorted(tuple(r) for r in C.resume_catalog_build(changed, root).collect())
    assert again == resumed


def test_only_unfinished_periods_are_parsed(spark, scratch_dir):
    entries = archive(spark, [entry("2021.QTR1/1.json", doc())])
    periods = spark.createDataFrame([(2021, 2)], "year int, quarter int")
    plan = extract_tickers(C.within_periods(entries, periods))._jdf.queryExecution().optimizedPlan().toString()
    # The join that drops other periods lies below the parse.
    assert plan.index("from_json") < plan.index("Join LeftSemi") < plan.index("LogicalRDD")


def test_identity_groups_follow_a_long_rename_chain(spark):
    from ledgerspark.operators.identity import filer_identity_groups

    # made-up chain: filer i reports tickers Ti and Ti+1, so all 41 tickers are linked
    rows = []
    for i in range(40):
        for t in (i, i + 1):
            rows.append((len(rows), f"T{t:03d}", 2020, 1, f"2020.QTR1/{i:010d}-20-{len(rows):05d}.json"))
    got = filer_identity_groups(spark.createDataFrame(rows, S.CATALOG_SCHEMA)).collect()
    assert len(got) == 41
    assert {(r.group, r.tickers, r.filers) for r in got} == {("T000", 41, 40)}


def test_merging_the_same_catalog_again_changes_nothing(spark, dirty, scratch_dir):
    from ledgerspark.operators.merge import merge_into_store
    from ledgerspark.sources.versions import current_version

    fresh = C.catalog_frame(dirty)
    root = f"{scratch_dir}/v"
    merge_into_store(fresh.limit(0), fresh, root)
    again = {r.change for r in merge_into_store(fresh.limit(0), fresh, root).collect()}
    assert again == {"unchanged"}
    assert current_version(spark, root) == 2


def test_one_file_reads_the_same_alone_and_within_the_archive(spark):
    from ledgerspark.plans.tables import archive_entries

    from .conftest import tables

    entries = archive_entries(spark, tables("sf0.01"))
    some = [r.location for r in ST.flatten_statements(entries).select("location").distinct().orderBy("location").limit(3).collect()]
    for loc in some:
        within = sorted((tuple(r) for r in ST.flatten_statements(entries).where(F.col("location") == loc).collect()), key=str)
        alone = sorted((tuple(r) for r in ST.flatten_statements(entries.where(F.col("path") == loc)).collect()), key=str)
        assert within == alone and within


def test_objects_in_scalar_fields_read_as_null_but_bracketed_strings_stay(spark):
    # made-up documents: one holds objects and arrays where scalars belong
    nested = json.dumps({"symbol": {"a": 1}, "year": [2020], "data": {"bs": [
        {"concept": "c1", "label": {"en": "x"}, "unit": "usd", "value": [1]},
    ]}})
    bracketed = json.dumps({"symbol": "[B]", "year": "{2020}", "data": {"bs": [
        {"concept": "c2", "label": "[Restated] revenue", "unit": "{usd}", "value": "{1}"},
    ]}})
    entries = archive(spark, [entry("2020.QTR1/n.json", nested), entry("2020.QTR1/b.json", bracketed)])
    items = {r.location: r for r in ST.flatten_statements(entries).collect()}
    assert items["2020.QTR1/n.json"].label is None and items["2020.QTR1/n.json"].value is None
    assert items["2020.QTR1/b.json"].label == "[Restated] revenue"
    assert items["2020.QTR1/b.json"].unit == "{usd}" and items["2020.QTR1/b.json"].value == "{1}"
    tickers = {r.location: r.ticker for r in extract_tickers(entries).collect()}
    assert tickers == {"2020.QTR1/n.json": None, "2020.QTR1/b.json": "[B]"}
    years = {r.location: r.year_raw for r in ST.cast_report_year(entries).collect()}
    assert years == {"2020.QTR1/n.json": None, "2020.QTR1/b.json": "{2020}"}


def test_csv_history_is_in_period_order_with_unknowns_last(spark):
    from ledgerspark.sources.catalog_csv import ticker_history_csv

    # made-up export lines for one ticker across files with different headers
    lines = [
        ("x/1.csv", 1, "ticker,year,quarter,json_id,location"),
        ("x/1.csv", 2, "QQ,2021,2,5,b"), ("x/1.csv", 3, "QQ,2020,4,7,a"), ("x/1.csv", 4, "QQ,2021,Q3,1,c"),
        ("x/2.csv", 1, "json_id,ticker,year,quarter,location"),
        ("x/2.csv", 2, "2,QQ,2021,2,d"), ("x/2.csv", 3, "x,QQ,2021,2,e"), ("x/2.csv", 4, "0,qq,2019,1,f"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = [(r.year, r.quarter, r.json_id, r.location) for r in ticker_history_csv(df, "QQ").collect()]
    assert got == [(2020, 4, 7, "a"), (2021, 2, 2, "d"), (2021, 2, 5, "b"), (2021, 2, None, "e"), (2021, None, 1, "c")]


def amounts(spark, rows):
    """Line items of one made-up ticker and concept: (year, quarter, amount)."""
    return spark.createDataFrame(
        [("AAA", "Cash", y, q, f"{y}.QTR{q}/{i}.json", "bs", a) for i, (y, q, a) in enumerate(rows)],
        "symbol string, concept string, year int, quarter int, location string, statement string, amount string",
    ).withColumn("amount", F.col("amount").cast("decimal(38,6)"))


def test_a_constant_history_gives_no_anomaly_score(spark):
    from ledgerspark.operators.line_items import value_anomaly_scores

    same = "123456789.1"
    rows = amounts(spark, [(2019, 1, same), (2019, 1, same), (2019, 2, same), (2019, 3, same), (2019, 4, "5")])
    last = value_anomaly_scores(rows).where("year = 2019 AND quarter = 4").first()
    assert last.history == 4 and last.hist_std == 0 and last.score is None


def test_anomaly_scores_compute_each_row_once(spark):
    from ledgerspark.operators.line_items import value_anomaly_scores

    seen = spark.sparkContext.accumulator(0)

    def counted(symbol):
        seen.add(1)
        return symbol

    rows = amounts(spark, [(2018 + i // 4, i % 4 + 1, str(i)) for i in range(12)])
    rows = rows.withColumn("symbol", F.udf(counted, "string")("symbol"))
    assert value_anomaly_scores(rows).count() == 12
    assert seen.value == 12


def test_anomaly_scores_of_large_amounts_are_exact(spark):
    import statistics

    from ledgerspark.operators.line_items import value_anomaly_scores

    past = [900000000001.0, 900000000002.0, 900000000003.0, 900000000005.0]
    rows = amounts(spark, [(2018, q + 1, str(a)) for q, a in enumerate(past)] + [(2019, 1, "900000000009")])
    last = value_anomaly_scores(rows).where("year = 2019").first()
    assert last.hist_std == pytest.approx(statistics.stdev(past), rel=1e-6)
    assert last.score == pytest.approx((900000000009 - statistics.mean(past)) / statistics.stdev(past), rel=1e-5)


def test_filings_are_counted_without_a_shuffle_by_filing(spark, dirty):
    from ledgerspark.operators.line_items import concept_frequency

    counted = concept_frequency(ST.flatten_statements(dirty, first_of=("statement", "concept")))
    assert "hashpartitioning(location" not in counted._jdf.queryExecution().executedPlan().toString()
    got = {(r.statement, r.concept): (r.filings, r.items) for r in counted.collect()}
    readable = ST.flatten_statements(dirty).where("statement = 'bs' AND concept = 'Assets'").collect()
    assert got["bs", "Assets"] == (len({r.location for r in readable}), len(readable))


def test_two_merges_at_once_write_different_versions(spark, dirty, scratch_dir):
    from ledgerspark.sources import versions as M

    catalog = C.catalog_frame(dirty)
    first, second = M.write_version(catalog, scratch_dir), M.write_version(catalog.limit(1), scratch_dir)
    assert first != second and M.current_version(spark, scratch_dir) is None
    M.publish_version(spark, scratch_dir, first)
    assert M.read_version(spark, scratch_dir).count() == catalog.count()


def test_csv_keeps_line_breaks_and_odd_quotes(spark, scratch_dir):
    from ledgerspark.sources import catalog_csv as CSV

    # made-up tickers
    tickers = ["A\nB", 'say "hi"\n', "a,b", " pad ", "", None, '"', "C"]
    rows = [(i, t, 2020, 1, f"2020.QTR1/{i}.json") for i, t in enumerate(tickers)]
    CSV.write_catalog_csv(spark.createDataFrame(rows, S.CATALOG_SCHEMA).coalesce(1), f"{scratch_dir}/csv")
    read = CSV.parse_catalog_lines(CSV.read_csv_lines(spark, f"{scratch_dir}/csv")).select(*CSV.CSV_COLUMNS)
    assert sorted(map(tuple, read.collect())) == rows


def test_case_conflicts_map_character_by_character(spark):
    tickers = ["straße", "STRASSE", "strasse", "Äb", "äB", "x"]  # made-up tickers
    rows = [(i, t, 2020, 1, f"2020.QTR1/{i}.json") for i, t in enumerate(tickers)]
    got = {r.norm: r.spellings for r in C.symbol_case_conflicts(spark.createDataFrame(rows, S.CATALOG_SCHEMA)).collect()}
    assert got == {"STRASSE": ["STRASSE", "strasse"], "ÄB": ["Äb", "äB"]}


@pytest.mark.parametrize("layout,stored", [("periods", {"periods"}), ("consolidated", {"catalog"}), ("both", {"periods", "catalog"})])
def test_a_catalog_is_stored_in_the_chosen_layout(spark, dirty, scratch_dir, layout, stored):
    import os

    catalog = C.catalog_frame(dirty)
    read = S.build_catalog(catalog, scratch_dir, layout=layout)
    assert {n for n in os.listdir(scratch_dir) if not n.startswith(".")} == stored
    assert sorted(map(tuple, read.collect()), key=str) == sorted(map(tuple, catalog.collect()), key=str)
    assert S.build_is_complete(spark, scratch_dir, layout)


def test_bracketed_headers_beside_nested_fields_of_the_same_name(spark):
    documents = [
        '{"symbol": "[B]", "year": "{2019}", "endDate": "[2019-12-31]", "x": {"symbol": {"a": 1}, "year": [2], "endDate": {}}}',
        '{"symbol": ["B"], "year": {"y": 2019}, "endDate": [], "x": {"symbol": "[B]"}}',
    ]
    rows = archive(spark, [entry(f"2020.QTR1/{k}.json", text) for k, text in enumerate(documents)])
    assert {r.location[-6]: r.ticker for r in extract_tickers(rows).collect()} == {"0": "[B]", "1": None}
    found = {r.location[-6]: (r.symbol, r.year, r.endDate) for r in scan_filings(rows).collect()}
    assert found == {"0": ("[B]", "{2019}", "[2019-12-31]"), "1": (None, None, None)}
