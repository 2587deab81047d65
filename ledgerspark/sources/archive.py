"""The filing archive as a table of entries.

The archive is a listing of everything under its root: one row per folder or
file with ``path`` (relative, ``/``-separated), ``is_dir``, ``length``,
``modified`` and, for files, the full ``content`` text.  Storing the listing
as a columnar table lets one Spark job scan millions of small filings without
opening each file separately, and lets the manifest-only jobs prune the
``content`` column entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import paths as P

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("is_dir", T.BooleanType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("modified", T.TimestampType(), False),
    T.StructField("content", T.StringType(), True),
])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive listing stored as Parquet."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def filing_files(entries: DataFrame, with_content: bool = False) -> DataFrame:
    """Filing files: non-empty, non-hidden files directly inside a period folder.

    Columns: ``location, folder, year, quarter, length, modified`` and, when
    asked, ``content``.  Without content the Parquet scan never reads the
    file text.
    """
    cols = [
        F.col("path").alias("location"),
        P.first_segment("path").alias("folder"),
        P.period_year(P.first_segment("path")).alias("year"),
        P.period_quarter(P.first_segment("path")).alias("quarter"),
        F.col("length"),
        F.col("modified"),
    ]
    if with_content:
        cols.append(F.col("content"))
    return entries.where(P.is_filing_file("path", "is_dir", "length")).select(*cols)


def list_filings(entries: DataFrame) -> DataFrame:
    """Manifest of filing files with period, size and landing time, no content."""
    return filing_files(entries, with_content=False)


def list_periods(entries: DataFrame) -> DataFrame:
    """Period folders at the root, ordered by name; empty periods included."""
    folders = entries.where(F.col("is_dir") & (P.segment_count("path") == 1))
    return (
        folders.select(
            F.col("path").alias("folder"),
            P.period_year("path").alias("year"),
            P.period_quarter("path").alias("quarter"),
        )
        .where(F.col("year").isNotNull())
        .orderBy("folder")
    )


def period_from_path(entries: DataFrame) -> DataFrame:
    """Year and quarter of every entry's top folder, null when it is no period.

    The top folder is the first segment of a path with two or more segments,
    or the path itself for a folder at the root; loose root files have none.
    """
    folder = F.when(P.segment_count("path") >= 2, P.first_segment("path")).when(F.col("is_dir"), F.col("path"))
    return entries.select(
        "path",
        P.period_year(folder).alias("year"),
        P.period_quarter(folder).alias("quarter"),
    )


def archive_size_by_period(entries: DataFrame) -> DataFrame:
    """Per root folder: entries, files, bytes, empty files and landing range.

    Counts direct children of each root folder (junk included); deeper
    entries are not counted.  Folders with no children still get a row.
    """
    roots = entries.where(F.col("is_dir") & (P.segment_count("path") == 1)).select(F.col("path").alias("folder"))
    children = entries.where(P.segment_count("path") == 2).select(
        P.first_segment("path").alias("folder"),
        "is_dir",
        "length",
        "modified",
    )
    is_file = ~F.col("is_dir")
    per_folder = children.groupBy("folder").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(is_file, 1)).alias("files"),
        F.sum(F.when(is_file, F.col("length"))).alias("bytes"),
        F.count(F.when(is_file & (F.col("length") == 0), 1)).alias("empty_files"),
        F.min(F.when(is_file, F.col("modified"))).alias("first_landed"),
        F.max(F.when(is_file, F.col("modified"))).alias("last_landed"),
    )
    return roots.join(per_folder, "folder", "left").select(
        "folder",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("empty_files", F.lit(0)).cast("bigint").alias("empty_files"),
        "first_landed",
        "last_landed",
    )


def late_landings(entries: DataFrame, days: int = 90) -> DataFrame:
    """Filing files that landed more than ``days`` after their folder's quarter ended."""
    files = filing_files(entries)
    end = P.quarter_end("year", "quarter")
    late = files.where(F.col("modified") > end + F.make_dt_interval(F.lit(days)))
    seconds = F.unix_micros("modified") - F.unix_micros(end)
    return late.select(
        "location", "year", "quarter", "modified",
        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )
