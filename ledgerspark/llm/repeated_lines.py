"""Deleting runs of lines that the corpus already has.

All documents together are one sequence of line ids, and a suffix starts at every line.
Suffixes are sorted by prefix doubling: ranked by their first line, then by their first
two, then four.  A rank for twice as many lines comes from the rank of a suffix and that
of the suffix behind its prefix, so a round is a join and an aggregate, and the lines
themselves are read once.  A suffix that shares its prefix with no other leaves the sort.

Suffixes of equal rank form an interval whose longest common prefix has at least so many
lines.  The first member of an interval, by document and line, is the original; the
others start a later copy.  A run counts by its lines or by its words, so that long
paragraphs count on fewer lines.  A longer run is the union of such intervals, so sorting
stops at the number of lines that always counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root
from .tokens import chunks, lines_of, span_hash_of_bytes, unused_name, words_of

#: A repeated run is deleted when it has so many lines, or so many words on fewer lines.
#: Lines without a word aren't counted.
MIN_LINES = 4
MIN_WORDS = 50


def line_ids(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``line`` (its number among the lines with a word), ``id``, a hash of its text, and ``enough``.

    ``enough`` is the number of lines, from this one on, that make a run which counts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                words = words_of(offsets, data)
                doc, start, stop = lines_of(words)
                line = np.arange(len(doc)) - np.searchsorted(doc, doc)
                ids = span_hash_of_bytes(data, start, stop).view(np.int64)
                # Every word lies in a line.  A run that would leave its text is never found repeated.
                before = np.append(np.searchsorted(words.start, start), len(words.start))
                enough = np.searchsorted(before, before[:-1] + min_words) - np.arange(len(doc))
                owner = batch.column("doc_id").slice(row, end - row).take(pa.array(doc))
                columns = [pa.array(line.astype(np.int32)), pa.array(ids), pa.array(np.minimum(enough, min_lines).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([owner, *columns], ["doc_id", "line", "id", "enough"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(number, f"doc_id {kind}, line int, id long, enough int")


def repeated_runs(lines: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Later copies of runs that count: ``doc_id``, ``line`` and ``length``, in lines.

    Every run of up to ``min_lines`` lines is listed, and longer ones as runs that overlap.
    """

    def longer(suffixes: DataFrame, step: int) -> DataFrame:
        """Suffixes with their rank as ``id`` and that of the suffix ``step`` lines on as ``next``."""
        behind = suffixes.select("doc_id", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
        return suffixes.join(behind, ["doc_id", "line"]).select("doc_id", "line", "enough", F.col("rank").alias("id"), "next")

    def copies(suffixes: DataFrame, length: int) -> DataFrame:
        later = suffixes.where((F.col("enough") <= length) & (F.struct("doc_id", "line") > F.col("original")))
        return later.select("doc_id", "line", F.lit(length).alias("length"))

    first = F.min(F.struct("doc_id", "line")).alias("original")
    suffixes, span, found = lines.withColumn("next", F.lit(0).cast("long")), 1, []
    while True:
        ranks = (
            suffixes.groupBy("id", "next").agg(F.count("*").alias("n"), first)
            .where("n > 1").orderBy("id", "next").withColumn("rank", F.monotonically_increasing_id()).drop("n")
        )
        suffixes = suffixes.join(ranks, ["id", "next"]).select("doc_id", "line", "enough", "rank", "original").checkpoint()
        found.append(copies(suffixes, span))
        if span >= min_lines:
            return reduce(DataFrame.union, found)
        # Two overlapping prefixes tell which suffixes share a length between two rounds.
        for length in range(span + 1, min(2 * span, min_lines)):
            between = longer(suffixes, length - span).where(F.col("enough") <= length)
            found.append(copies(between.join(between.groupBy("id", "next").agg(first), ["id", "next"]), length))
        step = min(span, min_lines - span)
        suffixes = longer(suffixes, step)
        span += step


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows of ``docs``, with later copies of repeated line runs cut out of ``text``.

    Adds ``n_removed``, the number of lines cut, in place of any column of that name.  A run
    counts when it has ``min_lines`` lines or ``min_words`` words, within a document as well
    as between documents, and the copy with the least ``doc_id`` stays.  Other lines keep
    their text; a null text stays null.  Rows that share a ``doc_id`` count as one document,
    and rows without one are left alone.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_removed")
    gone, owner = unused_name("gone", docs.columns), unused_name("owner", docs.columns)

    @F.pandas_udf("text string, n_removed long")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, numbers in zip(texts, repeated, strict=True):
            if numbers is None or text is None:
                kept.append(text)
                removed.append(0)
                continue
            numbers = set(numbers.tolist())
            number, rest, lines = -1, [], text.split("\n")
            for line in lines:
                worded = bool(line.strip(" \t\r\x0b\x0c"))
                number += worded
                if not (worded and number in numbers):
                    rest.append(line)
            kept.append("\n".join(rest))
            removed.append(len(lines) - len(rest))
        return pd.DataFrame({"text": kept, "n_removed": removed})

    runs = repeated_runs(line_ids(docs, min_lines, min_words), min_lines).groupBy(F.col("doc_id").alias(owner))
    copies = runs.agg(F.collect_set(F.struct("line", "length")).alias("runs")).select(
        owner, F.flatten(F.transform("runs", lambda run: F.sequence(run.line, run.line + run.length - 1))).alias(gone)
    )
    found = unused_name("cut", docs.columns)
    joined = docs.join(copies, F.col("doc_id") == F.col(owner), "left").withColumn(found, cut("text", gone))
    return joined.select(*(F.col(f"{found}.text").alias(c) if c == "text" else f"`{c}`" for c in docs.columns), f"{found}.n_removed")
