"""Validating every file in the archive's folders.

Each file directly inside a root folder gets exactly one reason, the first
that applies: ``bad_folder``, ``hidden``, ``empty``, ``not_json``,
``no_symbol``, ``bad_statement`` or ``ok``.  Files that parse also get
``bad_year`` and ``bad_dates`` flags.  Passing filings and quarantined files
go to separate tables, each with the archive's own columns, so downstream jobs
read the clean table like an archive while the rejects stay inspectable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import filing_json as J
from ..functions import paths as P
from ..functions.values import report_date, report_year
from ..plans.partitioning import spread_rows
from ..sources.archive import ARCHIVE_SCHEMA

REASONS = ("bad_folder", "hidden", "empty", "not_json", "no_symbol", "bad_statement", "ok")
REPORT_COLUMNS = ("location", "year", "quarter", "reason", "bad_year", "bad_dates")
ENTRY_COLUMNS = tuple(ARCHIVE_SCHEMA.names)
STORED_SCHEMA = T.StructType(
    [T.StructField(name, kind) for name, kind in zip(REPORT_COLUMNS, (
        T.StringType(), T.IntegerType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.BooleanType()))]
    + ARCHIVE_SCHEMA.fields + [T.StructField("passed", T.BooleanType())]
)


def validate_files(entries: DataFrame) -> DataFrame:
    """One row per file directly inside a root folder: ``REPORT_COLUMNS``, then ``ENTRY_COLUMNS`` as they were."""
    files = entries.where(~F.col("is_dir") & (P.segment_count("path") == 2)).select(
        F.col("path").alias("location"),
        P.period_year(P.first_segment("path")).alias("year"),
        P.period_quarter(P.first_segment("path")).alias("quarter"),
        P.file_name("path").alias("name"),
        *ENTRY_COLUMNS,
    )
    files = spread_rows(files, "location")
    readable = J.is_single_json_object("content")
    parsable = F.col("year").isNotNull() & ~P.is_hidden_name("name") & (F.col("length") > 0) & readable
    docs = files.select(
        "location", "year", "quarter", "name", *ENTRY_COLUMNS, readable.alias("readable"),
        F.when(parsable, J.parse_filing("content", J.HEADER_READ_SCHEMA)).alias("doc"),
        F.when(parsable, J.raw_data("content")).alias("raw_data"),
    )
    doc = F.col("doc")
    raw = F.col("raw_data")
    symbol = J.string_field(doc, "symbol")
    bad_statement = (
        J.statement_not_array(raw, "bs") | J.statement_not_array(raw, "cf") | J.statement_not_array(raw, "ic")
    )
    reason = (
        F.when(F.col("year").isNull(), "bad_folder")
        .when(P.is_hidden_name("name"), "hidden")
        .when(F.col("length") == 0, "empty")
        .when(~F.col("readable"), "not_json")
        .when(symbol.isNull(), "no_symbol")
        .when(bad_statement, "bad_statement")
        .otherwise("ok")
    )
    checked = F.col("reason").isin("ok", "no_symbol", "bad_statement")
    year_ok = report_year(J.scalar_text(doc, "year")).isNotNull()
    dates_ok = (
        report_date(J.scalar_text(doc, "startDate")).isNotNull()
        & report_date(J.scalar_text(doc, "endDate")).isNotNull()
    )
    return docs.select(
        "location", "year", "quarter", reason.alias("reason"),
        (~year_ok).alias("bad_year"), (~dates_ok).alias("bad_dates"), *ENTRY_COLUMNS,
    ).select(
        "location", "year", "quarter", "reason",
        F.when(checked, F.col("bad_year")).alias("bad_year"),
        F.when(checked, F.col("bad_dates")).alias("bad_dates"),
        *ENTRY_COLUMNS,
    )


def write_validation(checked: DataFrame, root: str) -> None:
    """Write passing files to the clean table under ``root`` and the rest to quarantine.

    Both are partitions of one write, so each content is checked and written
    once, without a shuffle, and the two tables appear together.
    """
    checked.withColumn("passed", F.col("reason") == "ok").write.partitionBy("passed").parquet(root)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The ``REPORT_COLUMNS`` of all files, passed or not; contents aren't read."""
    return spark.read.schema(STORED_SCHEMA).parquet(root).select(*REPORT_COLUMNS)


def clean_filings(spark: SparkSession, root: str) -> DataFrame:
    """The clean table, in the shape of an archive listing; quarantined files aren't opened."""
    return spark.read.schema(STORED_SCHEMA).parquet(root).where("passed").select(*ENTRY_COLUMNS)


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: ``location`` and ``reason`` of each rejected file, then the file as it was."""
    return spark.read.schema(STORED_SCHEMA).parquet(root).where("not passed").select("location", "reason", *ENTRY_COLUMNS)
