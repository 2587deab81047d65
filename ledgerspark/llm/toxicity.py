"""Scoring documents for toxicity, on words restored from their disguises.

Labelled documents teach which word beginnings give toxic text away.  They are learned
one by one: the one found in most toxic documents that none before it explains, and in
few others.  Words that merely stand beside toxic ones in copies of a text explain
nothing new and aren't taken.  Beginnings instead of words cover inflected forms.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .deobfuscation import character_model, restored_words

#: Labelled documents learned from, at most; those with the least hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Lengths of word beginnings, in characters.
BEGINNINGS = range(4, 9)
#: A beginning must explain so many toxic documents that no other does.
MIN_EXPLAINED = 3
#: Toxic documents that a beginning must explain for each other document that has it.
MIN_ODDS = 5

_WORD = re.compile(r"[^\W\d_]{4,}")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _beginnings(text: str | None, model: np.ndarray, known: dict[str, str]) -> set[str]:
    text = (text or "").lower()
    words = set(_WORD.findall(text)).union(restored_words(text, model, known))
    return {word[:n] for word in words for n in BEGINNINGS if len(word) >= n}


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    usable = labels.where(~is_held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Word beginnings and the probability that a document with one is toxic."""

    def toxic_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            found = [sorted(_beginnings(text, model, known)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["beginnings"])

    sample = _sample(docs, labels)
    toxic = sample.where("toxic = 1").mapInArrow(toxic_documents, "beginnings array<string>").toArrow()["beginnings"].combine_chunks()
    document = np.repeat(np.arange(len(toxic)), toxic.value_lengths().to_numpy())
    found = toxic.flatten().dictionary_encode()
    names = np.array(found.dictionary.to_pylist(), str)
    order = np.argsort(names)
    names, index = names[order], np.argsort(order)[found.indices.to_numpy()]
    total = np.bincount(index, minlength=len(names))
    candidates = frozenset(names[total >= MIN_EXPLAINED])

    def other_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            found = [b for text in batch.column("text").to_pylist() for b in _beginnings(text, model, known) & candidates]
            seen, n = np.unique(np.array(found, object).astype(str), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.tolist(), pa.string()), pa.array(n)], ["beginning", "n"])

    others = sample.where("toxic <> 1").mapInArrow(other_documents, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n")).toArrow()
    elsewhere = np.zeros(len(names))
    elsewhere[np.searchsorted(names, np.array(others["beginning"].to_pylist(), str))] = others["n"].to_numpy()

    length = np.char.str_len(names) if len(names) else np.zeros(0)
    unexplained, learned = np.ones(len(toxic), bool), {}
    while len(names):
        gain = np.bincount(index[unexplained[document]], minlength=len(names)) * (total >= MIN_ODDS * elsewhere)
        best = np.lexsort((length, gain - elsewhere))[-1]
        if gain[best] < MIN_EXPLAINED:
            break
        learned[str(names[best])] = float((total[best] + 1) / (total[best] + elsewhere[best] + 2))
        unexplained[document[index == best]] = False
    return learned


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    One row per row of ``docs``.  ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no
    label).  Only texts are scored: null and empty ones have nothing toxic and score low, as
    everything does without labels.
    """
    model = character_model(docs)
    learned = learn(docs, labels, model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            found = (_beginnings(text, model, known) & learned.keys() for text in batch.column("text").to_pylist())
            scores = [1 - 0.98 * math.prod(1 - learned[b] for b in sorted(beginnings)) for beginnings in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    scored = docs.select("doc_id", is_held_out().alias("held_out"), "text").mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic; rows without a ``doc_id`` stay."""
    return docs.join(toxicity_scores(docs, labels).where("predicted = 1").select("doc_id"), "doc_id", "left_anti")
