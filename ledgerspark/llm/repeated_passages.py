"""Removing passages that an earlier document already has.

A passage is a run of ``window`` words.  Windows are found level by level: half as
long ones first, and only those that repeat are extended to the double length, until
the length asked for is reached or no candidate is left.  Longer repeats need no
level of their own, as they consist of repeated windows.

The first level needn't look at every position.  Of the half windows inside any
window it keeps the one with the least hash, which is the same one in each copy, so
no repeat is missed and one position in fourteen is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import Words, chunks, mix, words_of

WINDOW_WORDS = 50


def _running(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``n`` consecutive values, found by doubling."""
    span, out = 1, values
    while span * 2 <= n:
        out = best(out[:-span], out[span:])
        span *= 2
    return best(out[: len(out) - (n - span)], out[n - span :]) if n > span else out


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the half windows that stand for the windows around them."""
    half = window // 2
    inner = window - half + 1
    hashes, _ = words.window_hash(half)
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = hashes[: len(hashes) - half + 1]
    least = _running(hashes, inner, np.minimum)
    least = np.where(words.doc[: len(least)] == words.doc[window - 1 :], least, np.uint64(0))
    edge = np.zeros(inner - 1, np.uint64)
    chosen = _running(np.concatenate([edge, least, edge]), inner, np.maximum) == hashes
    at = np.flatnonzero(chosen & (hashes > 0))
    return at, hashes[at]


def windows_around(words: Words, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all windows that contain a half window at one of the given positions."""
    hashes, whole = words.window_hash(window)
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, np.maximum(words.first[words.doc[at]], at - (window - window // 2)), 1)
    steps[at + 1] -= 1
    start = np.flatnonzero((np.cumsum(steps[:-1]) > 0) & whole)
    return start, hashes[start]


def _distinct(ids: pa.Array, words: Words, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """A row for each hash of each text, however often the text has it."""
    order = np.argsort(hashes, kind="stable")
    doc, hashes = words.doc[at[order]], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), ids.take(pa.array(doc[new]))], ["hash", "doc_id"])


def _listed(words: Words, at: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Those of the positions whose hash is in the list of their text."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lists), dtype=np.uint64), sizes)
    wanted = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return at[np.isin(mix(hashes ^ mix(words.doc[at].astype(np.uint64))), mix(wanted ^ mix(owner)))]


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def _owners(found: DataFrame) -> DataFrame:
    """Hashes that several documents have, with the least of their ids."""
    return found.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("hash", "owner")


def _beside_text(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Every text with the hashes found for it, if any.

    Texts without hashes are kept, so that Spark shuffles the texts once and reads them
    again for the next join.
    """
    return docs.select("doc_id", "text").join(hashes, "doc_id", "left").select("doc_id", "text", "hashes")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and the ``hashes`` of its windows that a smaller ``doc_id`` has too."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                words = words_of(offsets, data)
                yield _distinct(batch.column("doc_id").slice(row, end - row), words, *anchors(words, window))

    def next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                part = batch.slice(row, end - row)
                if part.column("hashes").null_count == part.num_rows:
                    continue
                words = words_of(offsets, data)
                at = _listed(words, *anchors(words, window), part.column("hashes"))
                yield _distinct(part.column("doc_id"), words, *windows_around(words, at, window))

    half = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(first_level, f"hash long, doc_id {kind}")
    candidates = _by_document(half.join(_owners(half), "hash"))
    whole = _beside_text(docs, candidates).mapInArrow(next_level, f"hash long, doc_id {kind}")
    return _by_document(whole.join(_owners(whole), "hash").where("doc_id > owner"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the words that lie in a window which a smaller ``doc_id`` has too.

    Returns ``doc_id``, ``text`` (the words kept, joined by one space), ``n_words`` and
    ``n_removed`` for each row; other columns are left out.  Windows are judged on the
    texts as given, not on what is left of them, so order doesn't matter.  Repeats
    within one document stay.  A null text counts as an empty one.  Rows that share a
    ``doc_id`` count as one document, and rows without one are never cut.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                part = batch.slice(row, end - row)
                words = words_of(offsets, data)
                hashes, whole = words.window_hash(window)
                at = np.flatnonzero(whole) if part.column("hashes").null_count < part.num_rows else np.zeros(0, np.int64)
                at = _listed(words, at, hashes[at], part.column("hashes"))
                steps = np.zeros(len(hashes) + 1, np.int64)
                steps[at] += 1
                steps[at + window] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                removed = np.bincount(words.doc[gone], minlength=end - row)
                kept = []
                for k, (first, last) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    text = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    if removed[k]:
                        text = [text[w] for w in np.flatnonzero(~gone[first:last])]
                    kept.append(b" ".join(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed)],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return _beside_text(docs, repeated_windows(docs, window)).mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long")
