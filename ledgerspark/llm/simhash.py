"""Near-duplicate documents by SimHash, linked through binary tries.

A fingerprint has 64 bits, each the majority among the hashes of a text's shingles, so
similar texts differ in few bits.  Fingerprints that differ in at most ``MOST_BITS`` are
linked, and links connect documents to components.

Links are found by joining a binary trie of fingerprints with itself.  Pairs of nodes are
followed down together; a pair ends as soon as its prefixes differ in too many bits.
The tries are small and spread over tasks: of four quarters of the bits, two linked
fingerprints have at least one in common, so each quarter's values deal fingerprints out
to tries.  A trie that gets too many is dealt out again by quarters of its other bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root
from .components import connected_components
from .tokens import chunks, mix, words_of

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints of one trie at most.
TRIE_SIZE = 1 << 11
#: Pairs of leaves that the tries joined at once may have.
PAIRS_AT_ONCE = 1 << 22

_SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLOCK = 1 << 17


def fingerprints_of(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """SimHash of each text; zero for one without words.

    A shingle is ``SHINGLE_WORDS`` words in lower case (A to Z), joined by spaces; repeated ones count again.
    """
    words = words_of(offsets, _LOWER[data])
    sizes = np.diff(words.first)
    # The texts with one space after each word: shingles are slices of them.
    length = words.end - words.start
    start = np.cumsum(length + 1) - length - 1
    joined = np.full(int((length + 1).sum()), 0x20, np.uint8)
    inside = np.repeat(words.start - start, length + 1) + np.arange(len(joined))
    last = np.zeros(len(joined), bool)
    last[start + length] = True
    joined[~last] = words.data[inside[~last]]
    text = joined.tobytes()
    doc = np.repeat(np.arange(len(sizes)), np.maximum(sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1)))
    first = words.first[doc] + np.arange(len(doc)) - np.searchsorted(doc, doc)
    final = np.minimum(first + SHINGLE_WORDS, words.first[doc + 1]) - 1
    begin, end = start[first].tolist(), (start[final] + length[final]).tolist()
    ones, total = np.zeros((len(sizes), 64), np.int64), np.bincount(doc, minlength=len(sizes))
    for k in range(0, len(doc), _BLOCK):
        spans = zip(begin[k : k + _BLOCK], end[k : k + _BLOCK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(text[b:e], _SEED) for b, e in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        part = doc[k : k + _BLOCK]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ones[part[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    majority = 2 * ones > total[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit integer, of each row; null texts count as empty."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                found = pa.array(fingerprints_of(offsets, data).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), found], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(fingerprint, f"doc_id {kind}, fingerprint long")


def _quarters(same: int) -> list[int]:
    """Masks of the quarters of the bits that aren't in ``same``."""
    left = [1 << bit for bit in range(64) if not same >> bit & 1]
    return [sum(left[k * len(left) // 4 : (k + 1) * len(left) // 4]) for k in range(4)]


def dealt_out(members: DataFrame) -> DataFrame:
    """Each fingerprint once for each quarter of the bits that its trie doesn't have in common.

    ``trie`` tells the tries apart, and ``same`` holds the bits known to be equal within one.
    """
    names = members.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie, same, prints = (batch.column(c).to_numpy().view(np.uint64) for c in ("trie", "same", "fingerprint"))
            for known in np.unique(same).tolist():
                rows = np.flatnonzero(same == np.uint64(known))
                for quarter in _quarters(known):
                    masked = np.uint64(known | quarter)
                    key = mix(mix(trie[rows] ^ masked) + (prints[rows] & np.uint64(quarter)))
                    columns = [key.view(np.int64), np.full(len(rows), masked).view(np.int64), prints[rows].view(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("id").take(pa.array(rows))], names)

    return members.mapInArrow(deal, members.schema)


def close_pairs(prints: np.ndarray, first: np.ndarray, most_bits: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the fingerprints of one trie that differ in at most ``most_bits``.

    Trie ``k`` has the sorted fingerprints ``first[k]:first[k + 1]``.  A node is a run of
    them, and all pairs of nodes of one depth are followed down at once.
    """
    a_low, a_high = first[:-1], first[1:]
    b_low, b_high, differ = a_low, a_high, np.zeros(len(a_low), np.int64)
    found = []
    for bit in range(63, -1, -1):
        own = a_low == b_low
        leaves = ~own & (a_high - a_low == 1) & (b_high - b_low == 1)
        left, right = a_low[leaves], b_low[leaves]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= most_bits
        found.append((left[near], right[near]))
        go_on = ~leaves & ~(own & (a_high - a_low == 1))
        a_low, a_high, b_low, b_high, differ, own = (x[go_on] for x in (a_low, a_high, b_low, b_high, differ, own))
        if not len(a_low):
            break
        ones = np.append(0, np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64))
        a_mid, b_mid = a_high - (ones[a_high] - ones[a_low]), b_high - (ones[b_high] - ones[b_low])
        other = ~own
        a_low, a_high, b_low, b_high, differ = (
            np.concatenate(parts) for parts in (
                (a_low, a_mid, a_low, a_mid[other]), (a_mid, a_high, a_mid, a_high[other]),
                (b_low, b_mid, b_mid, b_low[other]), (b_mid, b_high, b_high, b_mid[other]),
                (differ, differ, differ + 1, differ[other] + 1),
            )
        )
        kept = (a_low < a_high) & (b_low < b_high) & (differ <= most_bits)
        a_low, a_high, b_low, b_high, differ = (x[kept] for x in (a_low, a_high, b_low, b_high, differ))
    else:
        own = a_low == b_low
        found.append((a_low[~own], b_low[~own]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the least one that pairs ``a``, ``b`` connect it with."""
    label = np.arange(size)
    while len(a):
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def trie_links(members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the ``id`` of close fingerprints of each trie.

    Of all links between close fingerprints those are left out that others imply.
    """

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        trie, prints = (table.column(c).to_numpy().view(np.uint64) for c in ("trie", "fingerprint"))
        order = np.lexsort((prints, trie))
        by_trie = trie[order]
        first = np.append(np.flatnonzero(np.append(True, by_trie[1:] != by_trie[:-1])), len(trie))
        size = np.diff(first)
        turn = np.cumsum(size * size) // PAIRS_AT_ONCE
        ids = table.column("id").take(pa.array(order))
        for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(turn)) + 1):
            low, high = first[part[0]], first[part[-1] + 1]
            label = _forest(high - low, *close_pairs(prints[order[low:high]], first[part[0] : part[-1] + 2] - low))
            linked = np.flatnonzero(label != np.arange(len(label)))
            sides = [ids.take(pa.array(low + x)).combine_chunks() for x in (label[linked], linked)]
            yield from pa.table(sides, ["a", "b"]).to_batches()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by trie, so only the last trie of a batch can go on in the next one.
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            trie = held.column("trie").to_numpy()
            whole = int(np.searchsorted(trie, trie[-1])) if len(trie) else 0
            if whole >= _BLOCK:
                yield from links(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield from links(held)

    kind = members.schema["id"].dataType.simpleString()
    by_trie = members.select("trie", "fingerprint", "id").repartition("trie").sortWithinPartitions("trie")
    return by_trie.mapInArrow(join, f"a {kind}, b {kind}")


def fingerprint_links(prints: DataFrame, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Links that connect all ``id`` whose ``fingerprint`` differs from another in at most ``MOST_BITS``; no fingerprint may repeat."""
    crowded = prints.select(F.lit(0).cast("long").alias("trie"), F.lit(0).cast("long").alias("same"), "fingerprint", "id")
    found = None
    while True:
        members = dealt_out(crowded).checkpoint()
        large = members.groupBy("trie").count().where(F.col("count") > trie_size).select("trie").checkpoint()
        done = large.isEmpty()
        links = trie_links(members if done else members.join(large, "trie", "left_anti"))
        found = links if found is None else found.union(links)
        if done:
            return found
        crowded = members.join(large, "trie", "left_semi").select(*members.columns)


def similar_documents(docs: DataFrame, trie_size: int = TRIE_SIZE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the least ``doc_id`` that links lead to, of each row.

    Null texts and texts without words have fingerprint zero and are linked like others.  Rows
    without a ``doc_id`` get the component of an equal fingerprint, or null.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null").checkpoint()
    labels = connected_components(fingerprint_links(distinct, trie_size))
    known = distinct.join(labels, "id", "left").select("fingerprint", F.coalesce("label", "id").alias("component_id"))
    return prints.join(known, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
