"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of 13 words, and shorter items are one window.
The windows' hashes are broadcast, every position of every document is looked up
among them, and a match counts once all its words are compared.  All of it is
DataFrame expressions over one scan of the documents.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import unused_name

WINDOW_WORDS = 13
#: A document is contaminated when one word in so many, or more, lies in a benchmark window.
WORDS_PER_HIT = 20
#: Windows broadcast at once, some 50 MB.  Benchmarks with more are scanned for in blocks.
BLOCK_WINDOWS = 200_000

#: Once A-Z are lower-cased, words are runs of ASCII letters, digits and anything beyond ASCII.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def normalised_words(text: str = "text") -> Column:
    """Words of a text column in order; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"{_GAPS}+"), "")


def _key(words: Column, at: Column, n: int) -> Column:
    """Hash of the window's length and of five of its words; matches are compared in full."""
    chosen = sorted({0, n // 4, n // 2, 3 * n // 4, n - 1})
    return F.xxhash64(F.lit(n), *(F.get(words, at + k) for k in chosen))


def _windows_at(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """For each word position ``at`` of ``words``, the ``length`` and ``key`` of the windows that start there."""
    options = [F.struct(F.lit(n).alias("length"), _key(F.col("words"), F.col("at"), n).alias("key")) for n in lengths]
    if len(options) > 1:
        rows = rows.withColumn("window", F.explode(F.array(*options)))
    else:
        rows = rows.withColumn("window", options[0])
    return rows.withColumn("length", F.col("window.length")).withColumn("key", F.col("window.key")).drop("window")


def _window_text(words: str, at: str, length: str) -> Column:
    return F.concat_ws(" ", F.slice(words, F.col(at) + 1, F.col(length)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items, with the ids of the items that have them."""
    items = benchmark.select("item_id", normalised_words().alias("words")).withColumn("n_words", F.size("words")).where("n_words > 0")
    items = items.withColumn("length", F.least("n_words", F.lit(WINDOW_WORDS)))
    starts = items.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n_words") - F.col("length"))))
    return (
        starts.select("item_id", "length", _window_text("words", "at", "length").alias("window"))
        .groupBy("length", "window").agg(F.collect_set("item_id").alias("items"))
    )


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each occurrence of a window, and for the start of each document."""
    parts = windows.select(
        F.col("length").alias("item_length"), "window", "items", F.split("window", " ").alias("words"), F.lit(0).alias("at")
    )
    keyed = reduce(DataFrame.union, (parts.where(F.col("item_length") == n).select("window", "items", _key(F.col("words"), F.col("at"), n).alias("window_key")) for n in lengths))
    positions = docs.select("doc_id", normalised_words().alias("words")).select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    found = _windows_at(positions.drop("word"), lengths).join(F.broadcast(keyed), F.col("key") == F.col("window_key"), "left")
    # Compared after the join: as part of its condition, the text would be built at every position.
    same = F.col("window").isNotNull() & (_window_text("words", "at", "length") == F.col("window"))
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end"))
    return found.select(
        "doc_id", "at", F.size("words").alias("n_words"), F.when(same, F.col("items")).alias("items"), F.when(same, span).alias("span")
    ).where("span is not null or coalesce(at, 0) = 0").drop("at")


def _covered(spans: str) -> Column:
    """Words inside at least one of the spans, which are sorted by start."""
    step = lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["reach"]))).alias("words"),
        F.greatest(seen["reach"], span["end"]).alias("reach"),
    )
    return F.aggregate(spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")), step, lambda seen: seen["words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document consists of benchmark windows.

    Returns a row for each ``doc_id``: ``n_words``, ``n_hit`` (words inside a window that
    occurs), ``items`` (sorted ids of the items it belongs to), ``spans`` (``start`` and
    ``end`` word of each occurrence) and ``contaminated``.  Null texts have no words; with
    an empty benchmark nothing is hit.  Rows that share a ``doc_id`` count as one document.
    """
    windows = benchmark_windows(benchmark)
    sizes = windows.groupBy("length").count().collect()
    lengths = sorted(r["length"] for r in sizes) or [WINDOW_WORDS]
    blocks = -(-sum(r["count"] for r in sizes) // BLOCK_WINDOWS) or 1
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    hits = reduce(DataFrame.union, (_hits(docs, windows.where(block == k) if blocks > 1 else windows, lengths) for k in range(blocks)))
    found = hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).withColumn("n_hit", _covered("spans").cast("long"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged; rows without a ``doc_id`` stay."""
    bad = benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs``, with the words inside benchmark windows cut out of ``text``.

    A word goes with the punctuation and space after it; other text stays as it was.
    """
    spans, cut_id = unused_name("spans", docs.columns), unused_name("cut_id", docs.columns)
    cuts = benchmark_overlap(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias(cut_id), F.col("spans").alias(spans))
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all("text", F.lit(f"({word}{gap})"), F.lit(1))
    outside = F.filter(pieces, lambda _, k: ~F.exists(spans, lambda span: (k >= span["start"]) & (k < span["end"])))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        F.concat(F.regexp_extract("text", f"^{gap}", 0), F.array_join(outside, ""))
    )
    joined = docs.join(cuts, F.col("doc_id") == F.col(cut_id), "left")
    return joined.select(*(text.alias(c) if c == "text" else f"`{c}`" for c in docs.columns))
