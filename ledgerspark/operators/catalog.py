"""The filing catalog: one row per filing file with period, ticker and ordinal.

Catalog columns: ``json_id bigint, ticker string, year int, quarter int,
location string``.  ``location`` is the file's path relative to the archive
root and is the catalog's key; ``json_id`` numbers the files of a period from
0 in binary path order, so it is reproducible for a given archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import first_segment, period_quarter, period_year
from ..sources import catalog_store as S
from ..sources.archive import filing_files
from ..sources.filings import extract_tickers, extract_tickers_with_period
from .ordinals import ordinals_within_groups

CATALOG_COLUMNS = ["json_id", "ticker", "year", "quarter", "location"]
STORED_PREFIX = "../archive/"
#: Estimates from sketches of 2 ** 14 hashes are off by 1 % of the tickers of both periods or less, as a rule.
SKETCH_LOG_ENTRIES = 14


def catalog_rows(entries: DataFrame) -> DataFrame:
    """Catalog rows without ordinals: ``ticker, year, quarter, location``.

    Jobs that never look at ``json_id`` start here and skip ranking.
    """
    return extract_tickers_with_period(entries).select("ticker", "year", "quarter", "location")


def numbered_files(entries: DataFrame) -> DataFrame:
    """``location, year, quarter, json_id`` of every filing file; reads paths only."""
    files = filing_files(entries).select("location", "year", "quarter")
    return ordinals_within_groups(files, ["year", "quarter"], "location", "json_id")


def with_tickers(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Catalog rows of numbered files; ``entries`` must hold their documents."""
    return files.join(extract_tickers(entries), "location").select(*CATALOG_COLUMNS)


def catalog_frame(entries: DataFrame) -> DataFrame:
    """Catalog every filing file of an archive listing.

    Files are numbered by their paths, so building this frame parses no document.
    """
    return with_tickers(numbered_files(entries), entries)


def stored_catalog(snapshot: DataFrame) -> DataFrame:
    """A catalog written by the older tool, with ``location`` made relative to
    the archive root and periods as integers."""
    loc = F.col("location")
    return snapshot.select(
        F.col("json_id").cast("bigint").alias("json_id"),
        "ticker",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.when(loc.startswith(STORED_PREFIX), F.substring(loc, len(STORED_PREFIX) + 1, 1 << 30)).otherwise(loc).alias("location"),
    )


def filter_ticker(catalog: DataFrame, ticker: str) -> DataFrame:
    """Rows whose ticker equals ``ticker`` exactly; null never matches."""
    return catalog.where(F.col("ticker") == F.lit(ticker))


def sort_by_period(catalog: DataFrame) -> DataFrame:
    """Order by year, quarter and ordinal as integers."""
    return catalog.orderBy(
        F.col("year").cast("bigint"), F.col("quarter").cast("bigint"), F.col("json_id").cast("bigint")
    )


def ticker_history(catalog: DataFrame, ticker: str) -> DataFrame:
    """Every catalog row of one ticker in period order; nothing deduplicated."""
    return sort_by_period(filter_ticker(catalog, ticker))


def number_filings(stored: DataFrame) -> DataFrame:
    """Renumber a stored catalog from 0 per period in binary path order.

    Exact repeated rows count once; a location listed with several tickers
    keeps the smallest non-null one.
    """
    distinct = stored.groupBy("location", "year", "quarter").agg(F.min("ticker").alias("ticker"))
    numbered = ordinals_within_groups(distinct, ["year", "quarter"], "location", "json_id")
    return numbered.select(*CATALOG_COLUMNS)


def first_filings(entries: DataFrame, n: int = 100) -> DataFrame:
    """Catalog rows of the first ``n`` files of every period in path order.

    Only those files are parsed.  They are at most ``n`` a quarter, so their paths are broadcast.
    """
    files = numbered_files(entries).where(F.col("json_id") < F.lit(n))
    paths = F.broadcast(files.select(F.col("location").alias("path")))
    return with_tickers(files, entries.join(paths, "path", "left_semi"))


def entries_of_periods(entries: DataFrame, descending: bool = True, skip: int = 1, take: int = 1) -> DataFrame:
    """Archive entries in the periods at positions ``skip .. skip + take - 1`` in time
    order (newest first when ``descending``), counting periods that hold filing files.

    Periods are chosen by paths alone, so what is built on the result parses no other
    document.  They are few (one per quarter), so the chosen ones are broadcast.
    """
    periods = filing_files(entries).select("year", "quarter").distinct()
    order = [F.col("year").desc(), F.col("quarter").desc()] if descending else [F.col("year"), F.col("quarter")]
    return within_periods(entries, periods.orderBy(*order).offset(skip).limit(take))


def within_periods(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Archive entries in the folders of ``periods``, a table of ``year`` and ``quarter`` with one row a quarter at most."""
    folder = first_segment("path")
    inside = (period_year(folder) == periods["year"]) & (period_quarter(folder) == periods["quarter"])
    return entries.join(F.broadcast(periods), inside, "left_semi")


def resume_catalog_build(entries: DataFrame, root: str) -> DataFrame:
    """Finish an interrupted build of the archive's catalog at ``root``, and read it back.

    Only periods without a completion marker are parsed and written.  The consolidated catalog comes
    last, and its ``_SUCCESS`` marks the whole build complete.  Resuming a finished build changes nothing.
    """
    spark = entries.sparkSession
    if not S.build_is_complete(spark, root):
        # Periods are few (one per quarter), so their lists are small.
        current = sorted((r.year, r.quarter) for r in filing_files(entries).select("year", "quarter").distinct().collect())
        todo = sorted(set(current) - set(S.completed_periods(spark, root)))
        if todo:
            unfinished = within_periods(entries, spark.createDataFrame(todo, "year int, quarter int"))
            S.write_period_catalogs(catalog_frame(unfinished), root, todo)
        listed = F.broadcast(spark.createDataFrame(current, "year int, quarter int"))
        stored = S.read_catalog(spark, S.periods_path(root)).join(listed, ["year", "quarter"], "left_semi")
        S.write_catalog(stored, S.consolidated_path(root))
    return S.read_catalog(spark, S.consolidated_path(root))


def union_catalogs(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Bag union of a stored and a freshly built catalog, tagged by source."""
    return stored.select(*CATALOG_COLUMNS, F.lit("stored").alias("source")).unionByName(
        built.select(*CATALOG_COLUMNS, F.lit("built").alias("source"))
    )


def filings_per_period(catalog: DataFrame) -> DataFrame:
    """Files, unreadable files, distinct tickers and the hottest ticker's share per period.

    Counting per ``(period, ticker)`` first keeps each ticker's rows a single
    partial aggregate, so a ticker holding a large share of files costs one
    row per map task rather than one group in one task.
    """
    per_ticker = catalog.groupBy("year", "quarter", "ticker").agg(F.count(F.lit(1)).alias("n"))
    nn = F.col("ticker").isNotNull()
    return per_ticker.groupBy("year", "quarter").agg(
        F.sum("n").cast("bigint").alias("files"),
        F.coalesce(F.sum(F.when(~nn, F.col("n"))), F.lit(0)).cast("bigint").alias("null_tickers"),
        F.count(F.when(nn, 1)).cast("bigint").alias("tickers"),
        (F.coalesce(F.max(F.when(nn, F.col("n"))), F.lit(0)) / F.sum("n")).cast("double").alias("hot_share"),
    )


def approx_distinct_tickers_by_period(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per period (default 1% standard error)."""
    return catalog.groupBy("year", "quarter").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers"),
        F.count(F.lit(1)).alias("files"),
    )


def ticker_sketches(catalog: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """One theta sketch of each period's tickers; it keeps ``2 ** log_entries`` hashes at most, however many tickers there are."""
    named = catalog.where(F.col("ticker").isNotNull())
    return named.groupBy("year", "quarter").agg(F.theta_sketch_agg("ticker", log_entries).alias("tickers"))


def shared_tickers(sketches: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """Estimated tickers that any two periods ``shared``, and that ``either`` has, from their sketches alone.

    Periods are few (one per quarter), so one task can number them.
    """
    numbered = sketches.withColumn("number", F.row_number().over(Window.orderBy("year", "quarter"))).withColumn("last", F.count(F.lit(1)).over(Window.partitionBy()))
    earlier = numbered.where("number < last").withColumn("number", F.explode(F.sequence(F.col("number") + 1, "last")))
    later = numbered.select("number", F.col("year").alias("later_year"), F.col("quarter").alias("later_quarter"), F.col("tickers").alias("later_tickers"))
    return earlier.join(later, "number").select(
        "year", "quarter", "later_year", "later_quarter",
        F.theta_sketch_estimate(F.theta_intersection("tickers", "later_tickers")).cast("double").alias("shared"),
        F.theta_sketch_estimate(F.theta_union("tickers", "later_tickers", log_entries)).cast("double").alias("either"),
    )


def latest_filing_per_ticker(catalog: DataFrame) -> DataFrame:
    """Each ticker's catalog row with the greatest (year, quarter, location),
    and the number of periods it filed in."""
    per_period = catalog.where(F.col("ticker").isNotNull()).groupBy("ticker", "year", "quarter").agg(
        F.max(F.struct("year", "quarter", "location", "json_id")).alias("best")
    )
    return per_period.groupBy("ticker").agg(
        F.max("best").alias("best"),
        F.count(F.lit(1)).alias("periods"),
    ).select("ticker", "best.year", "best.quarter", "best.location", "best.json_id", "periods")


def ticker_coverage(catalog: DataFrame) -> DataFrame:
    """First and last filing period, periods filed, files and span per ticker."""
    per_period = catalog.where(F.col("ticker").isNotNull()).groupBy("ticker", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_period.groupBy("ticker").agg(
        F.min(F.struct("year", "quarter")).alias("first"),
        F.max(F.struct("year", "quarter")).alias("last"),
        F.count(F.lit(1)).alias("periods"),
        F.sum("n").cast("bigint").alias("files"),
    )
    return agg.select(
        "ticker",
        F.col("first.year").alias("first_year"),
        F.col("first.quarter").alias("first_quarter"),
        F.col("last.year").alias("last_year"),
        F.col("last.quarter").alias("last_quarter"),
        "periods",
        "files",
        (4 * (F.col("last.year") - F.col("first.year")) + F.col("last.quarter") - F.col("first.quarter") + 1)
        .cast("int").alias("span"),
    )


def missing_quarters(catalog: DataFrame) -> DataFrame:
    """Quarters strictly between a ticker's first and last period with no filing.

    Each ticker's filed quarters are reduced to one row per quarter first;
    gaps come from comparing each filed quarter with the next one, so a
    ticker's row count never multiplies.
    """
    filed = catalog.where(F.col("ticker").isNotNull()).select(
        "ticker", (F.col("year") * 4 + F.col("quarter") - 1).alias("q")
    ).distinct()
    nxt = Window.partitionBy("ticker").orderBy("q")
    gaps = filed.select("ticker", "q", F.lead("q").over(nxt).alias("next_q")).where(F.col("next_q") > F.col("q") + 1)
    missing = gaps.select("ticker", F.explode(F.sequence(F.col("q") + 1, F.col("next_q") - 1)).alias("m"))
    return missing.select(
        "ticker",
        F.floor(F.col("m") / 4).cast("int").alias("year"),
        (F.col("m") % 4 + 1).cast("int").alias("quarter"),
    )


def top_tickers_by_filings(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with most files, ranked 1..k (ties by ticker)."""
    counts = catalog.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("files"))
    top = counts.orderBy(F.col("files").desc(), F.col("ticker")).limit(k)
    w = Window.orderBy(F.col("files").desc(), F.col("ticker"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticker", "files")


def simple_upper(text: Column) -> Column:
    """Upper case by character: one whose upper case has several, like ``ß``, stays as it is."""
    by_character = F.transform(F.split(text, ""), lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c))
    return F.when(text.rlike(r"^[\x00-\x7F]*\z"), F.upper(text)).otherwise(F.array_join(by_character, ""))


def symbol_case_conflicts(catalog: DataFrame) -> DataFrame:
    """Normalised tickers (trimmed, upper-cased) written in several spellings."""
    norm = simple_upper(F.regexp_replace(F.col("ticker"), r"(?U)^\s+|\s+$", ""))
    spell = catalog.where(F.col("ticker").isNotNull()).groupBy(norm.alias("norm"), "ticker").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = spell.where(F.col("norm") != "").groupBy("norm").agg(
        F.sort_array(F.collect_list("ticker")).alias("spellings"),
        F.sum("n").cast("bigint").alias("files"),
    )
    return agg.where(F.size("spellings") >= 2)


def sample_filings(catalog: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "location") -> DataFrame:
    """Keep each catalog row (or archive entry, with its ``path`` as ``key``) independently with probability ``fraction``.

    The draw is a hash of the row's location and the seed, so the sample does
    not depend on partitioning or task order and is the same on every run.
    """
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return catalog.where(u < F.lit(fraction))


def multi_filing_periods(rows: DataFrame) -> DataFrame:
    """Tickers with two or more files in one period, with their locations and
    how many of them are byte-identical copies of another file in the group.

    ``rows`` carries ``location, ticker, year, quarter, digest`` where
    ``digest`` is a SHA-256 of the file content; files are compared by digest
    so content is never shuffled.  Files are first grouped by digest, so the
    final group holds one entry per distinct content.
    """
    named = rows.where(F.col("ticker").isNotNull())
    per_digest = named.groupBy("ticker", "year", "quarter", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("location").alias("locs")
    )
    per_group = per_digest.groupBy("ticker", "year", "quarter").agg(
        F.sum("n").cast("bigint").alias("files"),
        F.sort_array(F.flatten(F.collect_list("locs"))).alias("locations"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("bigint").alias("identical_copies"),
    )
    return per_group.where(F.col("files") >= 2)
