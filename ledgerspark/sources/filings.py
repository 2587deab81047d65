"""Filing documents read from the archive with a declared schema.

``parsed_filings`` is the one place a filing's JSON is parsed.  Every job
that needs document fields starts from it, so readability, scalar text and
corrupt-record handling are the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import filing_json as J
from ..plans.partitioning import spread_rows
from .archive import filing_files


def parsed_filings(entries: DataFrame, header_only: bool = False) -> DataFrame:
    """Filing files with ``readable`` and the parsed document ``doc``.

    Columns: ``location, year, quarter, length, modified, content, readable,
    doc``.  ``doc`` is null for unreadable files.  With ``header_only`` the
    statements are skipped by the parser.
    """
    files = spread_rows(filing_files(entries, with_content=True), "location")
    schema = J.HEADER_READ_SCHEMA if header_only else J.FILING_READ_SCHEMA
    readable = J.is_single_json_object("content")
    return files.select(
        "location", "year", "quarter", "length", "modified", "content",
        readable.alias("readable"),
        F.when(readable, J.parse_filing("content", schema)).alias("doc"),
    )


def readable_filings(entries: DataFrame, header_only: bool = False,
                     statements: tuple[str, ...] = J.STATEMENTS) -> DataFrame:
    """Only the readable filings, with ``doc``; same columns as ``parsed_filings``.

    Filtering first means the readability test runs once per file and the
    parse only for readable files.  ``statements`` limits which statements
    are parsed.
    """
    files = spread_rows(filing_files(entries, with_content=True), "location")
    schema = J.HEADER_READ_SCHEMA if header_only else J.filing_read_schema(statements)
    return files.where(J.is_single_json_object("content")).select(
        "location", "year", "quarter", "length", "modified", "content",
        F.lit(True).alias("readable"),
        J.parse_filing("content", schema).alias("doc"),
    )


def extract_tickers(entries: DataFrame) -> DataFrame:
    """``location, ticker`` for every filing file; ticker is the top-level
    ``symbol`` string as written, null when the file is unreadable or the
    symbol is missing, null or not a string."""
    docs = parsed_filings(entries, header_only=True)
    return docs.select("location", J.string_field(F.col("doc"), "symbol").alias("ticker"))


def extract_tickers_with_period(entries: DataFrame) -> DataFrame:
    """``location, ticker, year, quarter`` for every filing file."""
    docs = parsed_filings(entries, header_only=True)
    return docs.select(
        "location", J.string_field(F.col("doc"), "symbol").alias("ticker"), "year", "quarter"
    )


def scan_filings(entries: DataFrame) -> DataFrame:
    """Every filing file as one nested row.

    Readable files carry header text, the three statements (null when absent,
    null or not an array) and ``corrupt_record`` = content when a statement
    is present but not an array.  Unreadable files carry only
    ``corrupt_record``.
    """
    docs = parsed_filings(entries)
    doc = F.col("doc")
    # Spark flags every file whose statements did not fit the schema, which
    # includes the wrong shapes; the exact key-level check runs only for those.
    data = J.raw_data("content")
    exact = F.lit(False)
    for s in J.STATEMENTS:
        exact = exact | J.statement_not_array(data, s)
    wrong_shape = F.when(F.col("readable") & doc.getField("_corrupt_record").isNotNull(), exact).otherwise(False)
    return docs.select(
        "location",
        *[J.scalar_text(doc, h).alias(h) for h in J.HEADER_FIELDS],
        *[J.statement_items(doc, s).cast(J.STATEMENT_TYPE).alias(s) for s in J.STATEMENTS],
        F.when(~F.col("readable") | wrong_shape, F.col("content")).alias("corrupt_record"),
    )
