"""Catalog jobs: each takes a session and the folder holding the input tables.

The archive listing is ``archive_entries``; ``catalog_snapshot`` is a catalog
stored by an earlier tool.  Every job reads its whole input and returns a
DataFrame; the ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators.identity import filer_identity_groups
from ..sources import archive as A
from ..sources import catalog_store as S
from ..sources.filings import extract_tickers, parsed_filings
from ..functions import filing_json as J
from .partitioning import scratch_path
from .reference_sql import CATALOG_CTE, FILING_FILES_CTE
from .tables import archive_entries, read_table

DEFAULT_TICKER = "QVXA"


def catalog_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_frame(archive_entries(spark, tables_dir))


def catalog_rows_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows without ordinals, for jobs that do not use ``json_id``."""
    return C.catalog_rows(archive_entries(spark, tables_dir))


def snapshot_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_snapshot")


# --- manifest -------------------------------------------------------------

def list_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.list_filings(archive_entries(spark, tables_dir))


LIST_FILINGS_SQL = "WITH " + FILING_FILES_CTE + """
SELECT location, folder, year, quarter, length, modified FROM filing_files"""


def list_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.list_periods(archive_entries(spark, tables_dir))


LIST_PERIODS_SQL = r"""
SELECT path AS folder,
       CAST(regexp_extract(path, '^([0-9]{4})[^/]QTR([1-4])$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^([0-9]{4})[^/]QTR([1-4])$', 2) AS INTEGER) AS quarter
FROM archive_entries
WHERE is_dir AND NOT contains(path, '/') AND regexp_matches(path, '^[0-9]{4}[^/]QTR[1-4]$')
ORDER BY folder"""


def period_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.period_from_path(archive_entries(spark, tables_dir))


PERIOD_FROM_PATH_SQL = r"""
WITH f AS (
  SELECT path, CASE WHEN contains(path, '/') THEN split_part(path, '/', 1)
                    WHEN is_dir THEN path END AS folder
  FROM archive_entries
)
SELECT path,
       CASE WHEN regexp_matches(folder, '^[0-9]{4}[^/]QTR[1-4]$')
            THEN CAST(regexp_extract(folder, '^([0-9]{4})', 1) AS INTEGER) END AS year,
       CASE WHEN regexp_matches(folder, '^[0-9]{4}[^/]QTR[1-4]$')
            THEN CAST(right(folder, 1) AS INTEGER) END AS quarter
FROM f"""


def archive_size_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.archive_size_by_period(archive_entries(spark, tables_dir))


ARCHIVE_SIZE_BY_PERIOD_SQL = """
WITH roots AS (SELECT path AS folder FROM archive_entries WHERE is_dir AND NOT contains(path, '/')),
children AS (
  SELECT split_part(path, '/', 1) AS folder, is_dir, length, modified
  FROM archive_entries WHERE len(string_split(path, '/')) = 2
)
SELECT r.folder,
       CAST(count(c.folder) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE NOT c.is_dir) AS BIGINT) AS files,
       CAST(coalesce(sum(c.length) FILTER (WHERE NOT c.is_dir), 0) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE NOT c.is_dir AND c.length = 0) AS BIGINT) AS empty_files,
       min(c.modified) FILTER (WHERE NOT c.is_dir) AS first_landed,
       max(c.modified) FILTER (WHERE NOT c.is_dir) AS last_landed
FROM roots r LEFT JOIN children c ON c.folder = r.folder
GROUP BY r.folder"""


def late_landings(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    return A.late_landings(archive_entries(spark, tables_dir), days)


LATE_LANDINGS_SQL = "WITH " + FILING_FILES_CTE + """,
q AS (
  SELECT *, make_timestamptz(CASE WHEN quarter = 4 THEN year + 1 ELSE year END,
                             CASE WHEN quarter = 4 THEN 1 ELSE quarter * 3 + 1 END, 1, 0, 0, 0, 'UTC') AS qend
  FROM filing_files
)
SELECT location, year, quarter, modified,
       CAST(floor((epoch_us(modified) - epoch_us(qend)) / 86400000000) AS INTEGER) AS days_late
FROM q WHERE modified > qend + INTERVAL 90 DAY"""


# --- building the catalog -------------------------------------------------

def extract_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_tickers(archive_entries(spark, tables_dir))


EXTRACT_TICKERS_SQL = "WITH " + CATALOG_CTE + """
SELECT location, ticker FROM catalog"""

CATALOG_SQL = "WITH " + CATALOG_CTE + """
SELECT json_id, ticker, year, quarter, location FROM catalog"""


def build_catalog(spark: SparkSession, tables_dir: str, root: str | None = None, layout: str = "both") -> DataFrame:
    """Catalog the archive into a store (partitioned and consolidated) and read it back."""
    if root and S.build_is_complete(spark, root, layout):
        return S.read_catalog(spark, S.layout_path(root, layout))
    root = root or scratch_path(spark, "catalog-store")
    return S.build_catalog(catalog_of(spark, tables_dir), root, layout=layout)


def write_catalog(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "catalog")
    return S.write_catalog(catalog_of(spark, tables_dir), path)


def write_period_catalogs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "catalog-store")
    return S.write_period_catalogs(catalog_of(spark, tables_dir), root)


WRITE_PERIOD_CATALOGS_SQL = "WITH " + CATALOG_CTE + """
SELECT year, quarter, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT) AS null_tickers,
       max(json_id) AS max_json_id
FROM catalog GROUP BY year, quarter"""


def first_filings(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return C.first_filings(archive_entries(spark, tables_dir), n)


FIRST_FILINGS_SQL = "WITH " + CATALOG_CTE + """
SELECT json_id, ticker, year, quarter, location FROM catalog WHERE json_id < 100"""


def select_periods(spark: SparkSession, tables_dir: str, descending: bool = True, skip: int = 1,
                   take: int = 1) -> DataFrame:
    return C.catalog_frame(C.entries_of_periods(archive_entries(spark, tables_dir), descending, skip, take))


SELECT_PERIODS_SQL = "WITH " + CATALOG_CTE + """,
chosen AS (SELECT DISTINCT year, quarter FROM catalog ORDER BY year DESC, quarter DESC LIMIT 1 OFFSET 1)
SELECT c.json_id, c.ticker, c.year, c.quarter, c.location
FROM catalog c JOIN chosen USING (year, quarter)"""


def union_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = C.stored_catalog(snapshot_of(spark, tables_dir))
    return C.union_catalogs(stored, catalog_of(spark, tables_dir))


UNION_CATALOGS_SQL = "WITH " + CATALOG_CTE + """
SELECT json_id, ticker, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CASE WHEN starts_with(location, '../archive/') THEN substr(location, 12) ELSE location END AS location,
       'stored' AS source
FROM catalog_snapshot
UNION ALL
SELECT json_id, ticker, year, quarter, location, 'built' AS source FROM catalog"""


# --- stored catalog lookups ------------------------------------------------

def filter_ticker(spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TICKER) -> DataFrame:
    return C.filter_ticker(snapshot_of(spark, tables_dir), ticker)


FILTER_TICKER_SQL = "SELECT * FROM catalog_snapshot WHERE ticker = 'QVXA'"


def ticker_history(spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TICKER) -> DataFrame:
    return C.ticker_history(snapshot_of(spark, tables_dir), ticker)


TICKER_HISTORY_SQL = "SELECT * FROM catalog_snapshot WHERE ticker = 'QVXA' ORDER BY year, quarter, json_id"


def sort_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sort_by_period(snapshot_of(spark, tables_dir))


SORT_BY_PERIOD_SQL = "SELECT * FROM catalog_snapshot ORDER BY year, quarter, json_id"


def read_period_catalog(spark: SparkSession, tables_dir: str, year: int = 2020, quarter: int = 1) -> DataFrame:
    return S.read_period_catalog(snapshot_of(spark, tables_dir), year, quarter)


READ_PERIOD_CATALOG_SQL = "SELECT * FROM catalog_snapshot WHERE year = 2020 AND quarter = 1"


def number_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.number_filings(C.stored_catalog(snapshot_of(spark, tables_dir)))


NUMBER_FILINGS_SQL = """
WITH s AS (
  SELECT ticker, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
         CASE WHEN starts_with(location, '../archive/') THEN substr(location, 12) ELSE location END AS location
  FROM catalog_snapshot
), d AS (SELECT location, year, quarter, min(ticker) AS ticker FROM s GROUP BY location, year, quarter)
SELECT CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY location) - 1 AS BIGINT) AS json_id,
       ticker, year, quarter, location
FROM d"""


# --- catalog analytics ------------------------------------------------------

def filings_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filings_per_period(catalog_rows_of(spark, tables_dir))


FILINGS_PER_PERIOD_SQL = "WITH " + CATALOG_CTE + """,
t AS (SELECT year, quarter, ticker, count(*) AS n FROM catalog GROUP BY ALL)
SELECT year, quarter, CAST(sum(n) AS BIGINT) AS files,
       CAST(coalesce(sum(n) FILTER (WHERE ticker IS NULL), 0) AS BIGINT) AS null_tickers,
       CAST(count(*) FILTER (WHERE ticker IS NOT NULL) AS BIGINT) AS tickers,
       CAST(coalesce(max(n) FILTER (WHERE ticker IS NOT NULL), 0) AS DOUBLE) / sum(n) AS hot_share
FROM t GROUP BY year, quarter"""


def approx_distinct_tickers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_distinct_tickers_by_period(catalog_rows_of(spark, tables_dir))


def latest_filing_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.latest_filing_per_ticker(catalog_of(spark, tables_dir))


LATEST_FILING_PER_TICKER_SQL = "WITH " + CATALOG_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY year DESC, quarter DESC, location DESC) AS rn,
         count(DISTINCT (year, quarter)) OVER (PARTITION BY ticker) AS periods
  FROM catalog WHERE ticker IS NOT NULL
)
SELECT ticker, year, quarter, location, json_id, CAST(periods AS BIGINT) AS periods FROM r WHERE rn = 1"""


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ticker_coverage(catalog_rows_of(spark, tables_dir))


TICKER_COVERAGE_SQL = "WITH " + CATALOG_CTE + """,
p AS (SELECT ticker, year * 4 + quarter - 1 AS q, count(*) AS n FROM catalog WHERE ticker IS NOT NULL GROUP BY ALL)
SELECT ticker,
       CAST(min(q) // 4 AS INTEGER) AS first_year, CAST(min(q) % 4 + 1 AS INTEGER) AS first_quarter,
       CAST(max(q) // 4 AS INTEGER) AS last_year, CAST(max(q) % 4 + 1 AS INTEGER) AS last_quarter,
       CAST(count(*) AS BIGINT) AS periods, CAST(sum(n) AS BIGINT) AS files,
       CAST(max(q) - min(q) + 1 AS INTEGER) AS span
FROM p GROUP BY ticker"""


def missing_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.missing_quarters(catalog_rows_of(spark, tables_dir))


MISSING_QUARTERS_SQL = "WITH " + CATALOG_CTE + """,
p AS (SELECT DISTINCT ticker, year * 4 + quarter - 1 AS q FROM catalog WHERE ticker IS NOT NULL),
b AS (SELECT ticker, min(q) AS lo, max(q) AS hi FROM p GROUP BY ticker),
allq AS (SELECT ticker, unnest(range(lo + 1, hi)) AS q FROM b WHERE hi > lo + 1)
SELECT a.ticker, CAST(a.q // 4 AS INTEGER) AS year, CAST(a.q % 4 + 1 AS INTEGER) AS quarter
FROM allq a ANTI JOIN p USING (ticker, q)"""


def multi_filing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = parsed_filings(archive_entries(spark, tables_dir), header_only=True)
    rows = docs.select(
        "location", J.string_field(F.col("doc"), "symbol").alias("ticker"), "year", "quarter",
        F.sha2(F.col("content"), 256).alias("digest"),
    )
    return C.multi_filing_periods(rows)


MULTI_FILING_PERIODS_SQL = "WITH " + CATALOG_CTE + """,
c AS (SELECT c.*, f.content FROM catalog c JOIN filing_files f USING (location) WHERE c.ticker IS NOT NULL),
d AS (SELECT *, count(*) OVER (PARTITION BY ticker, year, quarter, content) AS same FROM c)
SELECT ticker, year, quarter, CAST(count(*) AS BIGINT) AS files, list_sort(list(location)) AS locations,
       CAST(count(*) FILTER (WHERE same >= 2) AS BIGINT) AS identical_copies
FROM d GROUP BY ticker, year, quarter HAVING count(*) >= 2"""


def top_tickers_by_filings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return C.top_tickers_by_filings(catalog_rows_of(spark, tables_dir), k)


TOP_TICKERS_BY_FILINGS_SQL = "WITH " + CATALOG_CTE + """,
t AS (SELECT ticker, CAST(count(*) AS BIGINT) AS files FROM catalog WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY files DESC, ticker) AS INTEGER) AS rank, ticker, files
FROM t ORDER BY files DESC, ticker LIMIT 10"""


def symbol_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.symbol_case_conflicts(catalog_rows_of(spark, tables_dir))


SYMBOL_CASE_CONFLICTS_SQL = "WITH " + CATALOG_CTE + r""",
n AS (SELECT ticker, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS norm FROM catalog WHERE ticker IS NOT NULL)
SELECT norm, list_sort(list(DISTINCT ticker)) AS spellings, CAST(count(*) AS BIGINT) AS files
FROM n WHERE norm <> '' GROUP BY norm HAVING count(DISTINCT ticker) >= 2"""


def sample_filings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    entries = archive_entries(spark, tables_dir)
    files = C.sample_filings(C.numbered_files(entries), fraction, seed)
    return C.with_tickers(files, C.sample_filings(entries, fraction, seed, key="path"))


def filer_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filer_identity_groups(catalog_rows_of(spark, tables_dir))


def merge_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert a fresh catalog into a copy of the stored catalog and report the changes."""
    from ..operators.merge import merge_into_store

    root = root or scratch_path(spark, "catalog-versions")
    stored = C.stored_catalog(snapshot_of(spark, tables_dir))
    return merge_into_store(stored, catalog_of(spark, tables_dir), root)


MERGE_CATALOG_SQL = "WITH " + CATALOG_CTE + """,
s AS (
  SELECT DISTINCT json_id, ticker, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
         CASE WHEN starts_with(location, '../archive/') THEN substr(location, 12) ELSE location END AS location
  FROM catalog_snapshot
),
diff AS (
  SELECT s.location, bool_or(c.location IS NOT NULL AND (
           s.ticker IS DISTINCT FROM c.ticker OR s.year IS DISTINCT FROM c.year
           OR s.quarter IS DISTINCT FROM c.quarter OR s.json_id IS DISTINCT FROM c.json_id)) AS differs
  FROM s LEFT JOIN catalog c USING (location) GROUP BY s.location
)
SELECT coalesce(c.location, d.location) AS location,
       CASE WHEN d.location IS NULL THEN 'insert' WHEN c.location IS NULL THEN 'delete'
            WHEN d.differs THEN 'update' ELSE 'unchanged' END AS change,
       c.json_id, c.ticker, c.year, c.quarter
FROM catalog c FULL OUTER JOIN diff d ON c.location = d.location"""


def ticker_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filer's ticker changes in time order."""
    from ..operators.identity import ticker_renames as renames

    return renames(catalog_rows_of(spark, tables_dir))


TICKER_RENAMES_SQL = "WITH " + CATALOG_CTE + r""",
n AS (
  SELECT regexp_extract(split_part(location, '/', 2), '^([0-9]{10})-', 1) AS filer,
         upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, year, quarter
  FROM catalog WHERE ticker IS NOT NULL
),
u AS (
  SELECT filer, ticker, min(year * 4 + quarter - 1) AS first_q, max(year * 4 + quarter - 1) AS last_q
  FROM n WHERE ticker <> '' AND filer <> '' GROUP BY ALL
),
o AS (
  SELECT filer, ticker, first_q,
         lag(ticker) OVER (PARTITION BY filer ORDER BY first_q, ticker) AS old_ticker,
         lag(last_q) OVER (PARTITION BY filer ORDER BY first_q, ticker) AS old_last_q
  FROM u
)
SELECT filer, old_ticker, ticker AS new_ticker,
       CAST(old_last_q // 4 AS INTEGER) AS old_last_year, CAST(old_last_q % 4 + 1 AS INTEGER) AS old_last_quarter,
       CAST(first_q // 4 AS INTEGER) AS new_first_year, CAST(first_q % 4 + 1 AS INTEGER) AS new_first_quarter
FROM o WHERE old_ticker IS NOT NULL"""


def shared_tickers_between_periods(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store a sketch of each period's tickers and compare all periods by their sketches."""
    out = out or scratch_path(spark, "ticker-sketches")
    C.ticker_sketches(C.catalog_rows(archive_entries(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return C.shared_tickers(spark.read.parquet(out))
