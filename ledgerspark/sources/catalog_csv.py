"""CSV catalog exports: writing them, and parsing their lines by header name.

Export files differ in column order and width, some end lines with ``\\r``,
and tickers may be quoted, empty or padded.  Parsing works on lines
(``file, line_no, line``) so files already loaded as text rows and files read
from storage go through the same rules:

* line 1 of a file is its header and names the columns;
* a trailing carriage return is removed from every line;
* fields are split on commas outside double quotes; ``""`` inside a quoted
  field is a quote;
* blank lines and lines whose field count differs from the header's are
  dropped; columns the header lacks are null;
* an unquoted empty field is null, a quoted one the empty string;
* ``json_id``, ``year`` and ``quarter`` are integers only when written as
  base-10 integers.

Everything is column expressions; the only shuffle is the join of lines with
their file's header, which Spark broadcasts when the header table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import to_int, to_long

CSV_COLUMNS = ["json_id", "ticker", "year", "quarter", "location"]
# Commas followed by an even number of quotes lie outside quoted fields.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"([\s\S]*)"$'
# A line break inside quotes belongs to its field; a quote without a partner is plain text.
_CSV_LINE = r'((?:[^"\n]++|"[^"]*+"|")*+)(?:\n|\z)'


def split_fields(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, _FIELD_SEPARATOR, -1)


def field_value(raw: Column) -> Column:
    """Text of one raw field: quotes removed and ``""`` unescaped; an
    unquoted empty field is null."""
    inner = F.regexp_replace(F.regexp_extract(raw, _QUOTED, 1), '""', '"')
    return F.when(raw.rlike(_QUOTED), inner).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Typed catalog rows from ``file, line_no, line`` rows of CSV exports."""
    clean = lines.select("file", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    headers = (
        clean.where(F.col("line_no") == 1)
        .select("file", F.transform(split_fields("line"), field_value).alias("header"))
        .dropDuplicates(["file"])
    )
    body = clean.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    fields = body.join(headers, "file").select(
        "file", "line_no", "header", split_fields("line").alias("fields")
    ).where(F.size("fields") == F.size("header"))

    def column(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, field_value(F.element_at(F.col("fields"), pos)))

    return fields.select(
        "file",
        F.col("line_no").cast("bigint").alias("line_no"),
        to_long(column("json_id")).alias("json_id"),
        column("ticker").alias("ticker"),
        to_int(column("year")).alias("year"),
        to_int(column("quarter")).alias("quarter"),
        column("location").alias("location"),
    )


def ticker_history_csv(lines: DataFrame, ticker: str) -> DataFrame:
    """One ticker's rows from CSV exports, by year, quarter, ordinal, nulls last."""
    rows = parse_catalog_lines(lines).where(F.col("ticker") == F.lit(ticker))
    return rows.select(*CSV_COLUMNS).orderBy(
        F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col("json_id").asc_nulls_last()
    )


def write_catalog_csv(catalog: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write a catalog as CSV files with a ``json_id,ticker,year,quarter,location``
    header.  Fields with commas, quotes or edge spaces are quoted; nulls are
    written as unquoted empty fields and empty strings as ``""``."""
    (
        catalog.select(*CSV_COLUMNS)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line`` rows of the CSV files under ``path``.

    Each file is read whole so line numbers are exact; export files are
    bounded by the writer's records-per-file limit.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value"
    ).where(F.col("file").endswith(".csv"))
    lines = files.select("file", F.posexplode(F.regexp_extract_all("value", F.lit(_CSV_LINE), 1)).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
