"""Restoring words that were disguised by digits, symbols, spacing or repeated letters.

A disguised word is a lattice: each character stands for itself or for letters it can
imitate, and a run of one letter for one or two of it.  The most probable path under a
character model of the corpus is the word that was meant (a noisy-channel decoder).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import chunks

#: Letters that a digit or symbol can stand for.
IMITATED = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
_SIGNS = re.escape("".join(IMITATED))
_SPACED = re.compile(rf"(?<![^\W_])(?:[a-z{_SIGNS}][ ._*-]){{3,}}[a-z{_SIGNS}](?![^\W_])")
_MIXED = re.compile(rf"[a-z]+[{_SIGNS}]+[a-z][a-z{_SIGNS}]*|[{_SIGNS}]+[a-z][a-z{_SIGNS}]+")
_DRAWN_OUT = re.compile(r"([a-z])\1\1")
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, from all texts; index 0 is any gap."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(27**3, np.int64)
        for batch in batches:
            for _, _, _, data in chunks(batch.column(0)):
                letters = np.concatenate([[0, 0], _CLASS[data], [0]])
                seen += np.bincount((letters[:-2] * 27 + letters[1:-1]) * 27 + letters[2:], minlength=27**3)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["letters", "n"])

    table = docs.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(27**3)
    seen[table["letters"].to_numpy()] = table["n"]
    seen = seen.reshape(27, 27, 27) + 0.01
    return np.log(seen / seen.sum(2, keepdims=True))


def decode(disguised: str, model: np.ndarray) -> str:
    """The most probable word behind a disguised one."""
    best = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", re.sub(r"[ ._*-]", "", disguised)):
        letters = IMITATED.get(run[1], run[1])
        copies = (1, 2) if len(run[0]) > 2 else (len(run[0]),)
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in best.items():
            for letter in letters:
                for n in copies:
                    x, y, total = a, b, score
                    for _ in range(n):
                        c = ord(letter) - 96
                        total += model[x, y, c]
                        x, y = y, c
                    if (x, y) not in step or total > step[x, y][0]:
                        step[x, y] = (total, word + letter * n)
        best = step
    return max((score + model[a, b, 0], word) for (a, b), (score, word) in best.items())[1]


def _disguised(text: str) -> Iterator[str]:
    """Parts of a lower-case text that may be disguised words."""
    for found in _SPACED.finditer(text):
        yield found[0]
    drawn_out = _DRAWN_OUT.search(text)
    for token in set(text.split()):
        if not token.isalpha() and (found := _MIXED.search(token)):
            yield found[0]
        elif drawn_out and _DRAWN_OUT.search(token):
            yield from (part for part in re.findall("[a-z]+", token) if _DRAWN_OUT.search(part))


def restored_words(text: str, model: np.ndarray, known: dict[str, str]) -> list[str]:
    """Words behind the disguised ones of a lower-case text; ``known`` keeps results between calls."""
    words = []
    for part in _disguised(text):
        if (word := known.get(part)) is None:
            if len(known) > 100_000:
                known.clear()
            word = known[part] = decode(part, model)
        words.append(word)
    return words
