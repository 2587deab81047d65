"""Physical-plan checks: filters reach the Parquet scan, only needed columns
are read, no Python runs per row and flattening shuffles no line items."""

from __future__ import annotations

from ledgerspark.operators import catalog as C
from ledgerspark.operators import statements as ST
from ledgerspark.plans import catalog_jobs as CJ
from ledgerspark.plans import statement_jobs as SJ
from ledgerspark.plans.tables import archive_entries
from ledgerspark.sources import catalog_store as S

from .conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ticker_filter_reaches_the_scan(spark):
    p = plan(CJ.filter_ticker(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,QVXA)]" in p


def test_period_read_prunes_partitions(spark, scratch_dir):
    root = f"{scratch_dir}/store"
    S.write_period_catalogs(C.catalog_frame(archive_entries(spark, tables("sf0.001"))), root)
    stored = S.read_catalog(spark, S.periods_path(root))
    p = plan(S.read_period_catalog(stored, 2020, 1))
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p and "= 2020)" in p


def test_manifest_never_reads_file_content(spark):
    p = plan(CJ.list_filings(spark, tables("sf0.01")))
    assert "ReadSchema: struct<path:string,is_dir:boolean,length:bigint,modified:timestamp>" in p
    assert "content" not in p


def test_flattening_runs_in_the_jvm_without_an_item_shuffle(spark):
    for df in (ST.flatten_statements(archive_entries(spark, tables("sf0.01"))), SJ.balance_sheet(spark, tables("sf0.01"))):
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES)
        # the only exchange is the one spreading a small scan over the cores
        assert p.count("Exchange") <= 1
        assert "Exchange hashpartitioning(location" in p or "Exchange" not in p


def test_catalog_jobs_run_in_the_jvm(spark):
    for df in (CJ.filings_per_period(spark, tables("sf0.01")), SJ.concept_frequency(spark, tables("sf0.01"))):
        assert not any(node in plan(df) for node in PYTHON_NODES)


def test_documents_are_spread_only_on_request(spark):
    from ledgerspark.plans.partitioning import SPREAD_SETTING, spread_rows

    rows = spark.range(1000).coalesce(1)
    assert spread_rows(rows, "id") is rows
    spark.conf.set(SPREAD_SETTING, "6")
    try:
        spread = spread_rows(rows, "id")
        assert spread.rdd.getNumPartitions() == 6 and sorted(r.id for r in spread.collect()) == list(range(1000))
    finally:
        spark.conf.unset(SPREAD_SETTING)


def test_periods_are_chosen_before_documents_are_parsed(spark):
    text = CJ.select_periods(spark, tables("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    parse, choice = text.index("from_json"), text.index("LeftSemi")
    assert parse < choice  # plans list an operator above its input
