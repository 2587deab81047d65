"""Every job that has reference SQL returns the same rows as the SQL, on a
regular scale of the test tables and on the small table set with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ledgerspark.plans import catalog_jobs as CJ
from ledgerspark.plans import statement_jobs as SJ

from .compare import assert_same_bag
from .conftest import tables

CASES = [
    ("list_filings", CJ.list_filings, CJ.LIST_FILINGS_SQL),
    ("list_periods", CJ.list_periods, CJ.LIST_PERIODS_SQL),
    ("period_from_path", CJ.period_from_path, CJ.PERIOD_FROM_PATH_SQL),
    ("archive_size_by_period", CJ.archive_size_by_period, CJ.ARCHIVE_SIZE_BY_PERIOD_SQL),
    ("late_landings", CJ.late_landings, CJ.LATE_LANDINGS_SQL),
    ("extract_tickers", CJ.extract_tickers_job, CJ.EXTRACT_TICKERS_SQL),
    ("build_catalog", CJ.build_catalog, CJ.CATALOG_SQL),
    ("write_catalog", CJ.write_catalog, CJ.CATALOG_SQL),
    ("write_period_catalogs", CJ.write_period_catalogs, CJ.WRITE_PERIOD_CATALOGS_SQL),
    ("first_filings", CJ.first_filings, CJ.FIRST_FILINGS_SQL),
    ("select_periods", CJ.select_periods, CJ.SELECT_PERIODS_SQL),
    ("union_catalogs", CJ.union_catalogs, CJ.UNION_CATALOGS_SQL),
    ("filter_ticker", CJ.filter_ticker, CJ.FILTER_TICKER_SQL),
    ("read_period_catalog", CJ.read_period_catalog, CJ.READ_PERIOD_CATALOG_SQL),
    ("number_filings", CJ.number_filings, CJ.NUMBER_FILINGS_SQL),
    ("filings_per_period", CJ.filings_per_period, CJ.FILINGS_PER_PERIOD_SQL),
    ("latest_filing_per_ticker", CJ.latest_filing_per_ticker, CJ.LATEST_FILING_PER_TICKER_SQL),
    ("ticker_coverage", CJ.ticker_coverage, CJ.TICKER_COVERAGE_SQL),
    ("missing_quarters", CJ.missing_quarters, CJ.MISSING_QUARTERS_SQL),
    ("multi_filing_periods", CJ.multi_filing_periods, CJ.MULTI_FILING_PERIODS_SQL),
    ("top_tickers_by_filings", CJ.top_tickers_by_filings, CJ.TOP_TICKERS_BY_FILINGS_SQL),
    ("symbol_case_conflicts", CJ.symbol_case_conflicts, CJ.SYMBOL_CASE_CONFLICTS_SQL),
    ("merge_catalog", CJ.merge_catalog, CJ.MERGE_CATALOG_SQL),
    ("ticker_renames", CJ.ticker_renames, CJ.TICKER_RENAMES_SQL),
    ("flatten_statements", SJ.flatten_statements, SJ.FLATTEN_STATEMENTS_SQL),
    ("balance_sheet", SJ.balance_sheet, SJ.BALANCE_SHEET_SQL),
    ("cash_flow", SJ.cash_flow, SJ.CASH_FLOW_SQL),
    ("income_statement", SJ.income_statement, SJ.INCOME_STATEMENT_SQL),
    ("numeric_line_values", SJ.numeric_line_values, SJ.NUMERIC_LINE_VALUES_SQL),
    ("distinct_line_items", SJ.distinct_line_items, SJ.DISTINCT_LINE_ITEMS_SQL),
    ("filing_symbols", SJ.filing_symbols, SJ.FILING_SYMBOLS_SQL),
    ("filing_headers", SJ.filing_headers, SJ.FILING_HEADERS_SQL),
    ("parse_report_dates", SJ.parse_report_dates, SJ.PARSE_REPORT_DATES_SQL),
    ("cast_report_year", SJ.cast_report_year, SJ.CAST_REPORT_YEAR_SQL),
    ("statement_presence", SJ.statement_presence, SJ.STATEMENT_PRESENCE_SQL),
    ("concept_pivot", SJ.concept_pivot, SJ.CONCEPT_PIVOT_SQL),
    ("concept_frequency", SJ.concept_frequency, SJ.CONCEPT_FREQUENCY_SQL),
    ("label_variants", SJ.label_variants, SJ.LABEL_VARIANTS_SQL),
    ("unit_inventory", SJ.unit_inventory, SJ.UNIT_INVENTORY_SQL),
    ("conflicting_values", SJ.conflicting_values, SJ.CONFLICTING_VALUES_SQL),
    ("non_numeric_values", SJ.non_numeric_values, SJ.NON_NUMERIC_VALUES_SQL),
    ("filer_specific_concepts", SJ.filer_specific_concepts, SJ.FILER_SPECIFIC_CONCEPTS_SQL),
    ("quarter_over_quarter_change", SJ.quarter_over_quarter_change, SJ.QUARTER_OVER_QUARTER_CHANGE_SQL),
    ("restated_values", SJ.restated_values, SJ.RESTATED_VALUES_SQL),
    ("period_mismatch", SJ.period_mismatch, SJ.PERIOD_MISMATCH_SQL),
    ("amendment_changes", SJ.amendment_changes, SJ.AMENDMENT_CHANGES_SQL),
    ("concept_coverage_by_period", SJ.concept_coverage_by_period, SJ.CONCEPT_COVERAGE_BY_PERIOD_SQL),
]

ORDERED = [
    ("ticker_history", CJ.ticker_history, CJ.TICKER_HISTORY_SQL, lambda r: (r[2], r[3], r[0])),
    ("sort_by_period", CJ.sort_by_period, CJ.SORT_BY_PERIOD_SQL, lambda r: (r[2], r[3], r[0])),
    ("concept_time_series", SJ.concept_time_series, SJ.CONCEPT_TIME_SERIES_SQL, lambda r: (r[0], r[1], r[2], r[3])),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    assert_same_bag(job(spark, tables(scale)), tables(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", ORDERED, ids=[c[0] for c in ORDERED])
def test_ordered_job_matches_reference_sql(spark, scale, name, job, sql, key):
    assert_same_bag(job(spark, tables(scale)), tables(scale), sql, ordered=True, order_key=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_filings_shape_matches_reference_sql(spark, scale):
    shape = SJ.scan_filings_shape(SJ.scan_filings_job(spark, tables(scale)))
    assert_same_bag(shape, tables(scale), SJ.SCAN_FILINGS_SHAPE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_filings_items_agree_with_flattened_statements(spark, scale):
    from pyspark.sql import functions as F

    scanned = SJ.scan_filings_job(spark, tables(scale))
    exploded = scanned.select("location", F.inline(F.array(*[
        F.struct(F.lit(s).alias("statement"), F.array_distinct(F.col(s)).alias("items")) for s in ("bs", "cf", "ic")
    ]))).select("location", "statement", F.explode("items").alias("i")).select(
        "location", "statement", F.coalesce("i.concept", F.lit(None)).alias("concept"), "i.label", "i.unit", "i.value"
    )
    flat = SJ.flatten_statements(spark, tables(scale)).select("location", "statement", "concept", "label", "unit", "value")
    assert exploded.exceptAll(flat).count() == 0 and flat.exceptAll(exploded).count() == 0
