"""Cross-entropy difference: is a text more like a target than like the corpus?

Two bigram models, one of the target documents and one of all documents, share a
vocabulary, all words of the corpus, and are smoothed alike.  A document's score is the mean
difference of their losses per word; the lower it is, the more the text resembles the target.

Words and bigrams are counted exactly, so the models grow with the corpus.  No task holds
a whole model.  Documents are dealt into parts of some megabytes.  Each part lists its distinct
words and bigrams as packed arrays, cut by ranges of their hashes; one task sums each range and
answers every part with the counts alone, in the order that it asked for.  Packed arrays take a
fraction of the room of rows, and both passes over a part's texts read the same shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import Words, chunks, mix, words_of

#: Text of one part, on average.
PART_BYTES = 8 << 20
#: Weight of the single-word model, in occurrences of the word before.
SMOOTHING = 20.0
#: What the models count: occurrences in target documents and in all.
MODELS = ("target", "all")
_LISTED = pa.schema([("range", pa.int64()), ("single", pa.bool_()), *((name, pa.binary()) for name in ("steps", *MODELS))])


def bigrams_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the one before it, and whether a text begins with the word."""
    begins = np.zeros(len(words.hash), bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    return mix(np.roll(words.hash, 1) * np.uint64(0x9E3779B97F4A7C15) + words.hash), begins


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest ones first; the highest, mostly zero, hardly take room once compressed."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0]


def _hashes(texts: pa.Table) -> Iterator[tuple[int, int, Words, np.ndarray, np.ndarray]]:
    """First and last row, words and bigrams of each run of texts, and where texts begin."""
    if len(texts):
        for row, end, offsets, data in chunks(texts["text"].combine_chunks()):
            words = words_of(offsets, data)
            yield row, end, words, *bigrams_of(words)


def count_part(texts: pa.Table, target: pa.Table, ranges: int) -> pa.Table:
    """Distinct words and bigrams of a part with their counts, one row for each range of hashes that has some.

    ``single`` marks words.  ``steps`` are the differences between sorted hashes.
    """
    chosen = np.zeros(len(texts), bool)
    # Spark hands over a side without rows as a table without columns.
    if len(texts) and len(target):
        chosen = pc.is_in(texts["doc_id"], value_set=target["id"].combine_chunks(), skip_nulls=True).to_numpy(zero_copy_only=False)
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    for row, end, words, pairs, begins in _hashes(texts):
        of = chosen[row:end][words.doc]
        found[False].append((pairs[~begins], of[~begins]))
        found[True].append((words.hash, of))
    # Hashes are spread evenly, so equal ranges hold about equally many.
    starts = np.array([k * 2**64 // ranges for k in range(ranges)], np.uint64)
    rows = []
    for single, parts in enumerate(found):
        if not parts:
            continue
        keys, at, every = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True, return_counts=True)
        wanted = np.bincount(at[np.concatenate([of for _, of in parts])], minlength=len(keys))
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        for k in np.flatnonzero(np.diff(cuts)):
            here = slice(cuts[k], cuts[k + 1])
            rows.append((int(k), bool(single), packed(np.diff(keys[here], prepend=np.uint64(0))), packed(wanted[here]), packed(every[here])))
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, _LISTED.types)], _LISTED)


def sum_range(listed: pa.Table) -> pa.Table:
    """Sum one range of hashes over all parts, and answer each row with the counts of the other half.

    Parts with even numbers form one half of the documents.  Counts come in the order of the row's hashes.
    """
    tables = []
    for single in (False, True):
        rows = listed.filter(pc.equal(listed["single"], single))
        if not len(rows):
            continue
        keys = [np.cumsum(unpacked(steps), dtype=np.uint64) for steps in rows["steps"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])
        half = np.repeat(rows["part"].to_numpy() % 2, np.diff(ends, prepend=0))
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        answers = []
        for model in MODELS:
            seen = np.concatenate([unpacked(counts) for counts in rows[model].to_pylist()])
            other = np.bincount(2 * at + half, seen, 2 * len(distinct))[2 * at + 1 - half]
            answers.append(pa.array([packed(counts) for counts in np.split(other, ends[:-1])], pa.binary()))
        tables.append(pa.table([rows["part"], rows["range"], rows["single"], *answers], ["part", "range", "single", *MODELS]))
    return pa.concat_tables(tables)


class Model:
    """What one part of the documents needs of the models: its words and bigrams with their counts in the other half."""

    def __init__(self, texts: pa.Table, counts: pa.Table, totals: dict[str, int], vocabulary: int) -> None:
        self.totals, self.vocabulary = totals, vocabulary
        found: list[list[np.ndarray]] = [[], []]
        for _, _, words, pairs, begins in _hashes(texts):
            found[False].append(pairs[~begins])
            found[True].append(words.hash)
        self.keys = [np.unique(np.concatenate([np.zeros(0, np.uint64), *parts])) for parts in found]
        # A last zero stands for the missing bigram at the beginning of a text.
        self.counts: list[dict[str, np.ndarray]] = [{m: np.zeros(1) for m in MODELS} for _ in found]
        for single in (False, True):
            if len(self.keys[single]):
                rows = counts.filter(pc.equal(counts["single"], single)).sort_by("range")
                self.counts[single] = {m: np.concatenate([*map(unpacked, rows[m].to_pylist()), [0]]).astype(float) for m in MODELS}

    def losses(self, words: Words, pairs: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Negative log probability of each word under the target's and the corpus' model.

        Counts of the corpus are scaled to the target's number of words, so that smoothing weighs
        the same in both.
        """
        word, pair = np.searchsorted(self.keys[True], words.hash), np.searchsorted(self.keys[False], pairs)
        out, size = [], self.totals["target"]
        for name in MODELS:
            scale = size / max(1, self.totals[name])
            before = self.counts[True][name][word] * scale
            alone = (before + 1) / (size + self.vocabulary)
            before, both = np.roll(before, 1), self.counts[False][name][pair] * scale
            before[begins] = both[begins] = 0
            out.append(-np.log((both + SMOOTHING * alone) / (before + SMOOTHING)))
        return np.stack(out)


def _half() -> Column:
    """Half of the documents that one belongs to."""
    return F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))


def _part(parts: int) -> Column:
    """Part of a document, even in one half and odd in the other.

    Rows without a ``doc_id`` can't be in the target and are dealt by their text.
    """
    text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return (2 * F.pmod(F.xxhash64("doc_id", text), F.lit(parts)) + _half()).alias("part")


def _sizes(docs: DataFrame, wanted: DataFrame) -> tuple[list[dict[str, int]], int]:
    """Words of each half, in target documents and in all, and the number of distinct words."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    counted = docs.select("doc_id", _half().alias("half"), F.size(words).alias("n")).where("n > 0")
    marked = counted.join(wanted.select("doc_id", F.lit(True).alias("chosen")), "doc_id", "left")
    sums = marked.groupBy("half").agg(F.sum(F.when(F.col("chosen"), F.col("n"))).alias("target"), F.sum("n").alias("all")).collect()
    totals = [{m: sum(r[m] or 0 for r in sums if r.half == half) for m in MODELS} for half in (0, 1)]
    distinct = docs.select(F.explode(words).alias("word")).select(F.xxhash64("word").alias("word")).distinct().count()
    return totals, max(1, distinct)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Losses of every text under a model of the target documents and under one of all.

    ``target`` lists the ``doc_id`` of the documents to resemble; repeated ones count once.  Returns
    ``doc_id``, ``n_words``, ``target_loss`` and ``corpus_loss`` (means per word) and ``score``, the first
    minus the second, for each row of ``docs``, also for repeated ones.  Either half of the documents is
    scored by models of the other half, so a target document gains nothing from having been counted
    itself.  Texts without words have null losses.  Without target documents, scores are
    defined but say nothing.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (2 * part_bytes)
    ranges = 2 * parts
    wanted = target.where("doc_id is not null").select("doc_id").distinct()
    totals, vocabulary = _sizes(docs, wanted)
    dealt = docs.select("doc_id", "text", _part(parts)).groupBy("part")
    chosen = wanted.select("doc_id", F.lit("").alias("text")).select(F.col("doc_id").alias("id"), _part(parts)).groupBy("part")

    def count(part: tuple, texts: pa.Table, ids: pa.Table) -> pa.Table:
        listed = count_part(texts, ids, ranges)
        return listed.append_column("part", pa.repeat(part[0], len(listed)))

    listed = dealt.cogroup(chosen).applyInArrow(count, "range long, single boolean, steps binary, target binary, all binary, part long")
    counts = listed.groupBy("range").applyInArrow(sum_range, "part long, range long, single boolean, target binary, all binary")
    shape = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, target_loss double, corpus_loss double, score double"

    def score(part: tuple, texts: pa.Table, counted: pa.Table) -> pa.Table:
        model = Model(texts, counted, totals[1 - part[0].as_py() % 2], vocabulary)
        n_words, means = [np.zeros(0, np.int64)], [np.zeros((2, 0))]
        for row, end, words, pairs, begins in _hashes(texts):
            n = np.diff(words.first)
            with np.errstate(invalid="ignore"):
                means.append(np.stack([np.bincount(words.doc, loss, end - row) / n for loss in model.losses(words, pairs, begins)]))
            n_words.append(n)
        wanted_loss, everything = np.concatenate(means, axis=1)
        losses = [pa.array(x, from_pandas=True) for x in (wanted_loss, everything, wanted_loss - everything)]
        return pa.table([texts["doc_id"], pa.array(np.concatenate(n_words)), *losses], ["doc_id", "n_words", "target_loss", "corpus_loss", "score"])

    return dealt.cogroup(counts.groupBy("part")).applyInArrow(score, shape)
