"""The clean and quarantine tables that validation leaves behind."""

from __future__ import annotations

from ledgerspark.operators import validation as V
from ledgerspark.operators.statements import flatten_statements
from ledgerspark.plans.statement_jobs import validate_filings
from ledgerspark.plans.tables import archive_entries

from .conftest import tables


def test_clean_table_reads_like_an_archive(spark, scratch_dir):
    out, entries = f"{scratch_dir}/validated", archive_entries(spark, tables("odd"))
    report = validate_filings(spark, tables("odd"), out)
    passed = report.where("reason = 'ok'").select("location")
    clean = V.clean_filings(spark, out)
    assert clean.count() == passed.count() > 0
    expected = sorted(map(str, flatten_statements(entries).join(passed, "location", "left_semi").collect()))
    assert sorted(map(str, flatten_statements(clean).collect())) == expected != []


def test_quarantine_keeps_rejected_files_as_they_were(spark, scratch_dir):
    out, entries = f"{scratch_dir}/validated", archive_entries(spark, tables("odd"))
    rejected = validate_filings(spark, tables("odd"), out).where("reason <> 'ok'").select("location")
    kept = V.quarantined_files(spark, out).select(*V.ENTRY_COLUMNS)
    expected = entries.join(rejected.withColumnRenamed("location", "path"), "path", "left_semi").select(*V.ENTRY_COLUMNS)
    assert rejected.count() > 0 and kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()


def test_empty_archive(spark, scratch_dir):
    out = f"{scratch_dir}/validated"
    V.write_validation(V.validate_files(archive_entries(spark, tables("odd")).limit(0)), out)
    assert V.read_report(spark, out).isEmpty() and V.clean_filings(spark, out).isEmpty() and V.quarantined_files(spark, out).isEmpty()
