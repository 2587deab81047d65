"""Words of a batch of texts as numpy arrays.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are scanned at once, so
a word costs a few array operations instead of a Python object.  Words are
runs of characters other than ASCII white space (space and U+0009 to U+000D).
Every word gets a 64-bit hash that depends on its bytes alone, which makes hashes
comparable between batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the arrays built from them take some 40 times as much.
CHUNK_BYTES = 1 << 21

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span, independent of where the span lies."""
    power, inverse = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hash_of_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span."""
    return _span_hash(_BYTE_CODE[data], starts, ends)


@dataclass
class Words:
    """Words of consecutive texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``doc`` is the text of
    each word, ``start`` and ``end`` its bytes within ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def window_hash(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each position on, and whether they lie in one text."""
        total = len(self.hash)
        hashes, valid = np.zeros(total, np.uint64), np.zeros(total, bool)
        if total >= n:
            at = np.arange(total - n + 1)
            hashes[: len(at)] = _span_hash(self.hash, at, at + n)
            valid[: len(at)] = self.doc[at] == self.doc[at + n - 1]
        return hashes, valid


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets, data


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``most`` bytes: first and last row, offsets, bytes.

    No text is cut; one longer than ``most`` forms a run of its own.
    """
    offsets, data = string_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, rows)
        yield row, end, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def words_of(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``chunks`` yields."""
    n = len(data)
    inside = ~_SPACE[data]
    after_gap = np.ones(n + 1, bool)
    after_gap[1:] = ~inside
    after_gap[offsets] = True
    start = np.flatnonzero(inside & after_gap[:n])
    before_gap = np.ones(n, bool)
    if n:
        before_gap[:-1] = ~inside[1:]
        cuts = offsets[1:] - 1
        before_gap[cuts[cuts >= 0]] = True
    end = np.flatnonzero(inside & before_gap) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, doc, first, span_hash_of_bytes(data, start, end))


def lines_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and end of each line that has a word, in order; ``\\n`` alone ends a line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 0x0A)
    texts = np.flatnonzero(np.diff(offsets))
    start = np.sort(np.concatenate([offsets[texts], breaks + 1]))
    end = np.sort(np.concatenate([offsets[texts + 1], breaks]))
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    return np.searchsorted(offsets, start, "right") - 1, start, end


def unused_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores in front until no column has it in any case."""
    taken = {c.lower() for c in taken}
    while name.lower() in taken:
        name = "_" + name
    return name
