"""Filer identity: tickers that belong to one filer across renames and spellings.

File names start with the filer's 10-digit number, and a filer keeps its
number when its ticker changes.  Filers and tickers form a bipartite graph
(one edge per distinct filer-ticker pair); its connected components are the
identity groups.  Components are found by min-label propagation on the edge
table: every ticker starts labelled with itself, and each round a filer takes
the least label of its tickers, a ticker the least label of its filers, and
then the label of its label (pointer jumping, which halves long rename chains
each round).  Labels only decrease, so the loop stops when a round changes
nothing; each round is a few joins and aggregations over distinct edges,
checkpointed so lineage stays short however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import file_name
from ..plans.partitioning import checkpoint_root


def filer_of(location: str = "location"):
    """The 10-digit filer number leading a file name, or null."""
    m = F.regexp_extract(file_name(location), r"^([0-9]{10})-", 1)
    return F.when(m != "", m)


def filer_edges(catalog: DataFrame) -> DataFrame:
    """Distinct (filer, ticker) pairs of catalog rows with a filer and a non-blank ticker."""
    return (
        catalog.select(filer_of("location").alias("filer"), "ticker")
        .where(F.col("filer").isNotNull() & F.col("ticker").isNotNull() & ~F.col("ticker").rlike(r"(?U)^\s*$"))
        .distinct()
    )


def connected_ticker_groups(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every ticker and filer with the least ticker of its component.

    Runs until a round changes no label; labels only decrease, so it ends.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    tickers = edges.select("ticker").distinct().select("ticker", F.col("ticker").alias("label"))
    changed = 1
    while changed:
        filers = edges.join(tickers, "ticker").groupBy("filer").agg(F.min("label").alias("label"))
        hooked = edges.join(filers, "filer").groupBy("ticker").agg(F.min("label").alias("label"))
        target = hooked.select(F.col("ticker").alias("label"), F.col("label").alias("label_of_label"))
        updated = hooked.join(target, "label", "left").select(
            "ticker", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = updated.alias("n").join(tickers.alias("o"), "ticker").where(F.col("n.label") != F.col("o.label")).count()
        tickers = updated
    filers = edges.join(tickers, "ticker").groupBy("filer").agg(F.min("label").alias("label"))
    return tickers, filers


def filer_identity_groups(catalog: DataFrame) -> DataFrame:
    """One row per ticker: its group (least ticker of the component) and the
    numbers of tickers and filers in the component."""
    tickers, filers = connected_ticker_groups(filer_edges(catalog))
    t_count = tickers.groupBy("label").agg(F.count(F.lit(1)).alias("tickers"))
    f_count = filers.groupBy("label").agg(F.count(F.lit(1)).alias("filers"))
    return (
        tickers.join(t_count, "label").join(f_count, "label")
        .select("ticker", F.col("label").alias("group"), "tickers", "filers")
    )


def ticker_renames(catalog: DataFrame) -> DataFrame:
    """Each filer's ticker changes in time order.

    Tickers are compared trimmed and upper-cased, so spelling variants of one
    ticker are not changes.  Catalog rows are reduced to one row per (filer,
    ticker) with the first and last period it was used, so a filer with many
    files is a handful of rows before the window.  Tickers are ordered by
    first period (then by text); each ticker after the first is a change from
    the one before it.
    """
    q = F.col("year") * 4 + F.col("quarter") - 1
    norm = F.upper(F.regexp_replace(F.col("ticker"), r"(?U)^\s+|\s+$", ""))
    used = (
        catalog.select(filer_of("location").alias("filer"), norm.alias("ticker"), q.alias("q"))
        .where(F.col("filer").isNotNull() & F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .groupBy("filer", "ticker").agg(F.min("q").alias("first_q"), F.max("q").alias("last_q"))
    )
    w = Window.partitionBy("filer").orderBy("first_q", "ticker")
    ordered = used.select("filer", "ticker", "first_q", F.lag("ticker").over(w).alias("old_ticker"),
                          F.lag("last_q").over(w).alias("old_last_q"))
    return ordered.where(F.col("old_ticker").isNotNull()).select(
        "filer",
        "old_ticker",
        F.col("ticker").alias("new_ticker"),
        F.floor(F.col("old_last_q") / 4).cast("int").alias("old_last_year"),
        (F.col("old_last_q") % 4 + 1).cast("int").alias("old_last_quarter"),
        F.floor(F.col("first_q") / 4).cast("int").alias("new_first_year"),
        (F.col("first_q") % 4 + 1).cast("int").alias("new_first_quarter"),
    )
