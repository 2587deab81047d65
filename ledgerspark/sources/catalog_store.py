"""Stored catalogs: Parquet layouts, build markers and versioned replacement.

A catalog store rooted at ``root`` holds:

* ``root/periods/year=Y/quarter=Q/`` - the catalog partitioned by period, each
  period folder carrying a ``_PERIOD_COMPLETE`` marker once fully written;
* ``root/catalog/`` - the consolidated catalog; Spark's ``_SUCCESS`` marker
  in it means the whole build completed.

Readers of a partitioned catalog name the period in a filter; Spark prunes
the other period folders before reading a byte.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fs

CATALOG_SCHEMA = T.StructType([
    T.StructField("json_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("location", T.StringType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
PERIOD_MARKER = "_PERIOD_COMPLETE"
#: Catalog rows of a period that go into one file.
ROWS_PER_FILE = 1_000_000


def periods_path(root: str) -> str:
    return f"{root.rstrip('/')}/periods"


def consolidated_path(root: str) -> str:
    return f"{root.rstrip('/')}/catalog"


def period_folder(root: str, year: int, quarter: int) -> str:
    return f"{periods_path(root)}/year={year}/quarter={quarter}"


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog stored as Parquet, partitioned by period or not."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path).select(*CATALOG_COLUMNS)


def read_period_catalog(catalog: DataFrame, year: int, quarter: int) -> DataFrame:
    """One period's rows of a stored catalog; pruned at the scan."""
    return catalog.where((F.col("year") == F.lit(year)) & (F.col("quarter") == F.lit(quarter)))


def write_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Write the consolidated catalog, replacing whatever was stored there, and
    return it read back."""
    catalog.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(path)
    return read_catalog(catalog.sparkSession, path)


def write_period_catalogs(catalog: DataFrame, root: str,
                          written: list[tuple[int, int]] | None = None) -> DataFrame:
    """Write one partition per period and mark the written periods complete.
    Returns one summary row per stored partition, read back from storage.

    ``written`` names the periods ``catalog`` holds when it is a part of the
    store; only those are replaced.  Otherwise ``catalog`` is the whole store,
    and periods that it doesn't hold are gone afterwards.

    A period has one file for each ``ROWS_PER_FILE`` rows, however many tasks catalog the archive.
    """
    spark = catalog.sparkSession
    (
        catalog.select(*CATALOG_COLUMNS)
        .repartition("year", "quarter", F.floor(F.col("json_id") / ROWS_PER_FILE))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if written is None else "dynamic")
        .partitionBy("year", "quarter")
        .parquet(periods_path(root))
    )
    stored = read_catalog(spark, periods_path(root))
    summary = period_summary(stored)
    if written is None:
        written = [(r.year, r.quarter) for r in summary.select("year", "quarter").collect()]
    # One small metadata call per period; issued concurrently since each waits
    # on the file system.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda p: fs.touch(spark, f"{period_folder(root, p[0], p[1])}/{PERIOD_MARKER}"), written))
    return summary


def period_summary(catalog: DataFrame) -> DataFrame:
    """Files, null tickers and greatest ordinal per stored period."""
    return catalog.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("ticker").isNull(), 1)).alias("null_tickers"),
        F.max("json_id").alias("max_json_id"),
    )


def layout_path(root: str, layout: str) -> str:
    """Folder of the table that is written last in a layout, hence marks it complete."""
    return periods_path(root) if layout == "periods" else consolidated_path(root)


def build_is_complete(spark: SparkSession, root: str, layout: str = "both") -> bool:
    return fs.exists(spark, f"{layout_path(root, layout)}/_SUCCESS")


def build_catalog(catalog: DataFrame, root: str, skip_if_complete: bool = True, layout: str = "both") -> DataFrame:
    """Store a catalog partitioned by period, consolidated or both, as ``layout`` says
    (``periods``, ``consolidated`` or ``both``).

    A store whose last table carries ``_SUCCESS`` is complete and is left alone
    when ``skip_if_complete``; a store without the marker (an interrupted run) is
    rebuilt.  With both, the consolidated table is copied from the partitioned
    one, so the archive is scanned once.  A table that an earlier run left in the
    other layout is the caller's to remove.
    """
    if layout not in ("periods", "consolidated", "both"):
        raise ValueError(f"unknown layout: {layout}")
    spark = catalog.sparkSession
    if not (skip_if_complete and build_is_complete(spark, root, layout)):
        if layout != "consolidated":
            write_period_catalogs(catalog, root)
            catalog = read_catalog(spark, periods_path(root))
        if layout != "periods":
            write_catalog(catalog, consolidated_path(root))
    return read_catalog(spark, layout_path(root, layout))


def completed_periods(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """Periods whose partition carries a completion marker."""
    done = []
    for y in fs.list_dirs(spark, periods_path(root)):
        if not y.startswith("year="):
            continue
        for q in fs.list_dirs(spark, f"{periods_path(root)}/{y}"):
            if q.startswith("quarter="):
                year, quarter = int(y[5:]), int(q[8:])
                if fs.exists(spark, f"{period_folder(root, year, quarter)}/{PERIOD_MARKER}"):
                    done.append((year, quarter))
    return sorted(done)
