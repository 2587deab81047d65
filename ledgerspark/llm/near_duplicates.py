"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles.  A shingle weighs more when
the document repeats it and a little less when many documents have it (TF-IDF).
Improved consistent weighted sampling draws samples such that two documents agree
on one with a probability equal to their weighted Jaccard similarity.  Samples are
joined in bands; documents that agree on a band are candidates, and each candidate
link is verified on the whole texts.

Groups of copies can be huge, so pairs within a group aren't listed.  Equal texts are
merged first.  In each bucket every text is then compared with two members: the one that
shares most buckets with others, which for edited copies is the text they derive from,
and the one that was numbered first.  That leaves few texts apart from others of their
bucket.  They are joined by their rarest shingles: two texts that are similar enough share one
among the first of them, so no link is lost and few pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root
from .components import connected_components
from .tokens import Words, chunks, mix, unused_name, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, ten bands of three samples miss one link in 1,300.
BANDS, BAND_SAMPLES = 10, 3
#: A shingle that a smaller share of all documents has counts as unique.
RAREST_SHARE = 1 / 4096
#: Counters of hashed shingles.  They tell such shares apart at any size: the more documents, the
#: closer the many rare shingles of a counter come to their mean, which is taken off.
FREQUENCY_BUCKETS = 1 << 16
#: Part of a shingle's weight that depends on how rare it is.  Copies make their own
#: shingles frequent; a larger part would push the members of large groups apart.
RARITY_SHARE = 0.25
#: Buckets with more members are dealt out in parts of about so many.
PART_MEMBERS = 1 << 12

_HASH_BITS = 43
_DRAWS = 1 << 16
_rng = np.random.default_rng(7)
_R = _rng.gamma(2, 1, _DRAWS).astype(np.float32)
_BETA = _rng.random(_DRAWS, np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, _DRAWS)).astype(np.float32)
_SALTS = _rng.integers(1, 2**63, BANDS * BAND_SAMPLES, dtype=np.uint64) | np.uint64(1)


def shingle_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, hash and number of occurrences, by text.

    A text of fewer words than a shingle has one shingle, of all its words.
    """
    hashes, whole = words.window_hash(SHINGLE_WORDS)
    doc, found = words.doc[whole], hashes[whole]
    sizes = np.diff(words.first)
    for n in range(1, SHINGLE_WORDS):
        if len(short := np.flatnonzero(sizes == n)):
            doc = np.concatenate([doc, short])
            found = np.concatenate([found, words.window_hash(n)[0][words.first[short]]])
    key = (doc.astype(np.uint64) << np.uint64(_HASH_BITS)) | (found >> np.uint64(64 - _HASH_BITS))
    key, count = np.unique(key, return_counts=True)
    return (key >> np.uint64(_HASH_BITS)).astype(np.int64), key & np.uint64((1 << _HASH_BITS) - 1), count


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Weight factor of each hashed shingle counter, from how many of all documents have it.

    The mean of all counters is taken off each, as that is what unrelated shingles
    in the same counter add.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, _, offsets, data in chunks(batch.column(0)):
                seen += np.bincount(_bucket(shingle_counts(words_of(offsets, data))[1]), minlength=FREQUENCY_BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(seen[used], texts))], ["bucket", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    total = max(2, int(table.loc[table.bucket == -1, "n"].sum()))
    seen = np.zeros(FREQUENCY_BUCKETS)
    table = table[table.bucket >= 0]
    seen[table.bucket.to_numpy()] = table.n
    rarest = max(1 / total, RAREST_SHARE)
    share = np.clip((seen - seen.mean()) / total, rarest, 1)
    return (1 - RARITY_SHARE + RARITY_SHARE * np.log(share) / np.log(rarest)).astype(np.float32)


def _weights(shingle: np.ndarray, count: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(count.astype(np.float32))) * rarity[_bucket(shingle)]


def band_keys(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have shingles, and their key in each band.

    A sample is the least ``log a`` of improved consistent weighted sampling over a
    text's shingles.  Its value depends on the shingle and its rounded weight alone,
    so it also tells which shingle was drawn.
    """
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    log_weight = np.log(weight)
    samples = np.empty((len(starts), len(_SALTS)), np.uint64)
    for k, salt in enumerate(_SALTS):
        bits = shingle * salt
        i = (bits >> np.uint64(48)).astype(np.int64)
        j = ((bits >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.int64)
        r, beta = _R[i], _BETA[i]
        log_a = _LOG_C[j] - r * (np.floor(log_weight / r + beta) - beta + 1)
        samples[:, k] = np.minimum.reduceat(log_a, starts).view(np.uint32)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for row in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(31) + samples[:, row::BAND_SAMPLES] + np.uint64(row + 1))
    return doc[starts], keys.view(np.int64)


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def sketches(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, a digest of the text and its band keys, none for texts without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, offsets, data in chunks(batch.column("text")):
                doc, shingle, count = shingle_counts(words_of(offsets, data))
                sizes = np.zeros(end - row, np.int64)
                keys = np.zeros((0, BANDS), np.int64)
                if len(doc):
                    has, keys = band_keys(doc, shingle, _weights(shingle, count, rarity))
                    sizes[has] = BANDS
                bands = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(keys.ravel()))
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), bands], ["doc_id", "digest", "bands"])

    source = docs.select("doc_id", "text", _digest().alias("digest"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(sketch, f"doc_id {kind}, digest binary, bands array<bigint>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``band``, ``key`` and ``id`` of the texts in each bucket that has several, and its ``size``."""
    members = texts.select("id", F.posexplode("bands").alias("band", "key"))
    crowded = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(crowded, ["band", "key"]).checkpoint()


def head_links(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each bucket's two heads and its other members."""
    shared = members.groupBy("id").agg(F.sum("size").alias("shared"))
    heads = members.join(shared, "id").groupBy("band", "key").agg(
        F.max_by("id", F.struct("shared", "id")).alias("hub"), F.min("id").alias("first"), F.first("size").alias("size")
    )
    parts = F.floor(F.col("size") / PART_MEMBERS).cast("int")
    dealt = members.select("band", "key", "id", F.pmod(F.xxhash64("id"), parts + 1).cast("int").alias("part"))
    heads = heads.select("band", "key", "size", F.explode(F.array_distinct(F.array("hub", "first"))).alias("head"))
    everywhere = heads.select("band", "key", "head", F.explode(F.sequence(F.lit(0), parts)).alias("part"))
    linked = dealt.join(everywhere, ["band", "key", "part"]).where("id <> head")
    return linked.select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()


def texts_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``id`` and ``label`` of the texts in buckets whose members have several labels."""
    labelled = members.join(labels, "id", "left").select("band", "key", "id", F.coalesce("label", "id").alias("label"))
    mixed = labelled.groupBy("band", "key").agg(F.min("label").alias("least"), F.max("label").alias("greatest")).where("least < greatest")
    return labelled.join(mixed, ["band", "key"]).select("id", "label").distinct()


def rare_shingles(texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The rarest shingles of each text, one row each, as many as it takes to find similar texts.

    All texts have their shingles in one order, rare ones first.  ``left`` and ``left_weight``
    tell how many there are from this one on and what they weigh, ``total`` and ``total_weight``
    what all do.  Of two similar texts, the first shingle that they share ``leads`` the smaller one.
    """
    both = 2 * similarity / (1 + similarity)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets, data in chunks(batch.column("text")):
                doc, shingle, count = shingle_counts(words_of(offsets, data))
                order = np.lexsort((shingle, -rarity[_bucket(shingle)], doc))
                weight = _weights(shingle, count, rarity).astype(np.float64)[order]
                ends = np.searchsorted(doc, doc, "right")
                heavier = np.append(0, np.cumsum(weight))
                total, left = ends - np.searchsorted(doc, doc), ends - np.arange(len(doc))
                total_weight, left_weight = heavier[ends] - heavier[ends - total], (heavier[ends] - heavier[:-1]) * (1 + 1e-9) + 1e-6
                found = (left >= similarity * total) | (left_weight >= similarity * total_weight)
                leads = (left >= both * total) | (left_weight >= both * total_weight)
                at = pa.array(row + doc[found])
                values = [shingle[order].view(np.int64), left, total, left_weight, total_weight, leads]
                columns = [batch.column("id").take(at), batch.column("label").take(at), *[pa.array(v[found]) for v in values]]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "shingle", "left", "total", "left_weight", "total_weight", "leads"])

    schema = "id long, label long, shingle long, left long, total long, left_weight double, total_weight double, leads boolean"
    return texts.select("id", "label", "text").mapInArrow(choose, schema)


def rare_links(shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts with different labels that share a rare shingle and could be similar enough.

    Most texts with a shingle can have one label, so pairs are formed with the others only.
    """
    per_label = shingles.groupBy("shingle", "label").count().groupBy("shingle")
    main = per_label.agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    mixed = shingles.join(main.drop("labels"), "shingle").withColumn("stray", F.col("label") != F.col("main")).checkpoint()
    x, y = mixed.where("leads").alias("x"), mixed.alias("y")
    share = similarity / (1 + similarity)
    enough = (F.least("x.left", "y.left") >= share * (F.col("x.total") + F.col("y.total"))) | (
        F.least("x.left_weight", "y.left_weight") >= share * (F.col("x.total_weight") + F.col("y.total_weight"))
    )
    matched = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label")) & enough
    pairs = [x.where(first).join(y.where(second), matched).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
             for first, second in (("x.stray", "true"), ("not x.stray", "y.stray"))]
    return pairs[0].union(pairs[1]).distinct()


def _similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """For each row the larger of the weighted and the plain Jaccard similarity of two texts.

    Copies make their own shingles frequent, hence lighter than an edit; the plain
    similarity keeps members of a large group together.
    """
    out = np.zeros(len(left))
    sides = [[], []]
    for side, column in zip(sides, (left, right), strict=True):
        for row, end, offsets, data in chunks(column):
            doc, shingle, count = shingle_counts(words_of(offsets, data))
            weight, cuts = _weights(shingle, count, rarity), np.searchsorted(doc, np.arange(end - row + 1))
            side += [(shingle[s:e], weight[s:e]) for s, e in zip(cuts[:-1], cuts[1:], strict=True)]
    for k, ((x, x_weight), (y, y_weight)) in enumerate(zip(*sides, strict=True)):
        both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        if len(both):
            common = np.minimum(x_weight[i], y_weight[j]).sum()
            out[k] = max(common / (x_weight.sum() + y_weight.sum() - common), len(both) / (len(x) + len(y) - len(both)))
    return out


def verified_links(texts: DataFrame, links: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The links whose whole texts are at least as similar as asked for."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array(_similarities(batch.column("left"), batch.column("right"), rarity) >= similarity)
            yield batch.select(["a", "b"]).filter(alike)

    pairs = links.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"
    )
    return pairs.select("a", "b", "left", "right").mapInArrow(verify, links.schema)


def _grouped(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``digest`` of each row, and for each digest its ``group_id`` and whether the group ``keeps`` that text."""
    checkpoint_root(docs.sparkSession)
    rarity = shingle_rarity(docs)
    sketched = sketches(docs, rarity).checkpoint()
    named = F.struct(F.col("doc_id").isNull(), "doc_id")
    distinct = sketched.groupBy("digest").agg(F.min(named).alias("named"), F.first("bands").alias("bands"))
    distinct = distinct.select("digest", "named.doc_id", "bands", F.monotonically_increasing_id().alias("id")).checkpoint()
    members = shared_buckets(distinct)
    wanted = distinct.join(members.select("id").distinct(), "id", "left_semi").select("id", F.col("doc_id").alias("owner"), "digest")
    texts = docs.select("doc_id", "text", _digest().alias("digest")).join(wanted, "digest").where(F.col("doc_id").eqNullSafe(F.col("owner")))
    texts = texts.select("id", "text").dropDuplicates(["id"]).checkpoint()

    labels = connected_components(verified_links(texts, head_links(members), rarity, similarity))
    apart = texts.join(texts_apart(members, labels), "id")
    links = verified_links(texts, rare_links(rare_shingles(apart, rarity, similarity), similarity), rarity, similarity).checkpoint()
    groups = distinct.drop("bands").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    if not links.isEmpty():
        for side in ("a", "b"):
            links = links.join(labels.select(F.col("id").alias(side), "label"), side, "left").withColumn(side, F.coalesce("label", side)).drop("label")
        merged = connected_components(links).select(F.col("id").alias("label"), F.col("label").alias("least"))
        groups = groups.join(merged, "label", "left").withColumn("label", F.coalesce("least", "label"))
    keeper = groups.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("keeper"))
    known = groups.join(keeper, "label").select("digest", F.col("keeper.doc_id").alias("group_id"), (F.col("keeper.digest") == F.col("digest")).alias("keeps"))
    return sketched.select("doc_id", "digest"), known


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the least ``doc_id`` of the near-duplicates it belongs to.

    One row per input row, without its other columns.  A document that resembles no
    other is its own group.  Texts that are equal are duplicates whatever their length;
    a null text counts as an empty one.  Rows that share a ``doc_id`` are documents of their
    own, and so are rows without one; a group of only such rows has a null ``group_id``.
    """
    rows, known = _grouped(docs, similarity)
    return rows.join(known, "digest").select("doc_id", "group_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, the one whose ``doc_id`` names it.

    A row without a ``doc_id`` stays if its group has no other; of equal ones one stays.
    Rows that repeat both ``doc_id`` and text stay or go together.
    """
    _, known = _grouped(docs, similarity)
    digest, group = (unused_name(name, docs.columns) for name in ("digest", "group_id"))
    kept = known.where("keeps").select(F.col("digest").alias(digest), F.col("group_id").alias(group))
    rows = docs.withColumn(digest, _digest())
    named = rows.join(kept, (rows["doc_id"] == kept[group]) & (rows[digest] == kept[digest]), "left_semi")
    nameless = rows.where("doc_id is null").join(kept.where(kept[group].isNull()), digest, "left_semi").dropDuplicates([digest])
    return named.unionByName(nameless).select(*docs.columns)
