"""Quality rules that judge how much of a text repeats itself.

For several lengths, the n-grams of a text are hashed with a rolling hash and those
that occurred earlier in the same text are marked; likewise whole lines.  A text fails
when too large a part of its word characters lies inside such copies.  The first
occurrence doesn't count, so a share says what could go without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .tokens import Words, chunks, lines_of, mix, span_hash_of_bytes, words_of

#: Largest share of word characters inside n-grams that came before, by words of the n-gram.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters inside lines that came before.
MAX_LINE_SHARE = 0.20
MIN_WORDS = 10
#: Largest percentage of words inside 5-grams that occur more than once, first ones included.
MAX_REPEAT_PERCENT = 20

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _copies(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries in text order: whether the same text has an equal one before, and any other at all."""
    key = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))  # whole hashes, told apart by text
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, any_copy = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_copy[order[1:]] = same
    any_copy[order[:-1]] |= same
    return later, any_copy


def _covered(n_words: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Words inside windows of ``n`` words from the given starts on."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[first[1:]] - sums[first[:-1]]


def _line_copies(words: Words, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word that equal an earlier line, and their characters."""
    doc, start, end = lines_of(words)
    later, _ = _copies(doc, span_hash_of_bytes(words.data, start, end))
    n = len(words.offsets) - 1
    return np.bincount(doc[later], minlength=n), np.bincount(doc[later], (characters[end] - characters[start])[later], n)


def measure(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and shares of each text of a chunk."""
    words = words_of(offsets, data)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    symbols = np.append(0, np.cumsum(_SYMBOLS[data]))
    length = characters[words.end] - characters[words.start]
    total = _per_text(length, words.first)
    n_dup_lines, dup_line_chars = _line_copies(words, characters)
    out = {
        "n_words": np.diff(words.first), "word_chars": total,
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]], "n_dup_lines": n_dup_lines,
        "line_share": dup_line_chars / np.maximum(1, characters[offsets[1:]] - characters[offsets[:-1]]),
    }
    candidates = None
    for n in MAX_NGRAM_SHARE:
        hashes, whole = words.window_hash(n)
        # An n-gram can only repeat where a shorter one does.
        at = np.flatnonzero(whole if candidates is None else whole & candidates)
        later, any_copy = _copies(words.doc[at], hashes[at])
        if candidates is None:
            out["n_repeat_words"] = _per_text(_covered(len(hashes), at[any_copy], n), words.first)
        candidates = np.zeros(len(hashes), bool)
        candidates[at[any_copy]] = True
        out[f"share_{n}"] = _per_text(length * _covered(len(hashes), at[later], n), words.first) / np.maximum(1, total)
    return out


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Counts, shares and verdict for each row of ``docs``.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars`` (code points inside words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` and ``n_repeat_words``;
    ``line_share`` and one ``share_<n>`` for each n-gram length; ``base_failed`` for texts
    that are too short or repeat too many 5-grams; and ``kept``.  A null or empty text has
    no words and fails.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shares = ["line_share", *(f"share_{n}" for n in MAX_NGRAM_SHARE)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                found = measure(offsets, data)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
                fine = found["line_share"] <= MAX_LINE_SHARE
                for n, most in MAX_NGRAM_SHARE.items():
                    fine &= found[f"share_{n}"] <= most
                columns = [batch.column("doc_id").slice(row, end - row), *(pa.array(found[c].astype(np.int64)) for c in _COUNTS)]
                columns += [*(pa.array(found[c].astype(float)) for c in shares), pa.array(failed), pa.array(~failed & fine)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, *shares, "base_failed", "kept"])

    shape = [f"doc_id {kind}", *(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in shares), "base_failed boolean", "kept boolean"]
    return docs.select("doc_id", "text").mapInArrow(judge, ", ".join(shape))
