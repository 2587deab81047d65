"""Finding license notices in documents.

Notices are retrieved by MinHash: overlapping windows of a document, about as long as a
notice, share a band with it with high probability when they hold it.  A candidate counts
when the window has most of the notice's five-word shingles, compared as text.

Windows are only taken around a notice's rare words.  They are chosen such that no text
without them can hold enough of its shingles, so nothing is missed.  All of it is
DataFrame expressions over one scan of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import normalised_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: A window that holds a notice has a Jaccard similarity of 0.4 or more with it, so that
#: twenty bands of one minimum miss one notice in 27,000.
BANDS = 20

#: Notices by which works name their license: SPDX identifier and text.  File headers and full
#: texts are known by a passage that no other license has, as they share most of their words.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("GPL-2.0", "General Public License is intended to guarantee your freedom to share and change free software--to make sure"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
)


def _shingles(words: Column, n: Column) -> Column:
    """Distinct shingles of the first ``n`` words, as text; a shorter text is one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), n - (SHINGLE_WORDS - 1)))
    return F.array_distinct(F.transform(starts, lambda k: F.array_join(F.slice(words, k, SHINGLE_WORDS), " ")))


def _bands(shingles: str) -> Column:
    """The least hash of the shingles under each of the band's hash functions."""

    def least(k: int) -> Column:
        return F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(F.lit(k), shingle)))

    return F.array(*map(least, range(BANDS)))


def rare_words(words: list[str]) -> list[str]:
    """Words of a notice without which a text can't hold enough of its shingles; longest ones first."""
    spans = [set(words[k : k + SHINGLE_WORDS]) for k in range(max(1, len(words) - SHINGLE_WORDS + 1))]
    chosen: list[str] = []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(not span & set(chosen) for span in spans) < CONTAINMENT * len(spans):
            break
        chosen.append(word)
    return chosen


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Notices with their words; ``notices`` lists name and text."""
    table = spark.createDataFrame(list(notices), "license string, text string")
    return table.select("license", normalised_words().alias("words")).where("size(words) > 0")


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License notices that documents hold.

    Returns a row for each ``doc_id`` and ``license`` found: ``containment``, the largest part
    of the notice's shingles in one place, and ``word``, the first word of the first window
    that holds it.  Documents without a notice have no row.
    """
    table = notice_table(docs.sparkSession, notices)
    known = [(r["license"], r["words"]) for r in table.collect()]
    anchors = {word: sorted({len(w) for _, w in known if word in rare_words(w)}) for _, words in known for word in rare_words(words)}
    templates = table.withColumn("shingles", _shingles(F.col("words"), F.size("words"))).select(
        "license", "shingles", F.size("words").alias("template_length"), F.posexplode(_bands("shingles")).alias("template_band", "template_key")
    )

    words = docs.select("doc_id", normalised_words().alias("words")).select("doc_id", "words", F.posexplode("words").alias("at", "word"))
    sizes = reduce(lambda other, word: F.when(F.col("word") == word, F.array(*map(F.lit, anchors[word]))).otherwise(other), anchors, F.array().cast("array<int>"))
    near = words.where(F.col("word").isin(list(anchors))).withColumn("length", F.explode(sizes))
    near = near.withColumn("begin", F.greatest(F.lit(0), F.col("at") - 2 * F.col("length"))).select(
        "doc_id", "at", "length", "begin", F.slice("words", F.col("begin") + 1, 4 * F.col("length")).alias("near")
    ).withColumn("step", F.greatest(F.lit(1), F.floor(F.col("length") / 4)).cast("int"))
    # Windows start at multiples of the step and are a step longer than the notice, so one holds it whole.
    first = F.greatest(F.lit(0), F.floor((F.col("at") - F.col("length") - F.col("step") + 1) / F.col("step"))).cast("int")
    starts = F.transform(F.sequence(first, F.floor(F.col("at") / F.col("step")).cast("int")), lambda k: k * F.col("step"))
    windows = near.withColumn("start", F.explode(starts)).where("start >= begin").select(
        "doc_id", "start", "length", F.slice("near", F.col("start") - F.col("begin") + 1, F.col("length") + F.col("step")).alias("window")
    )
    windows = windows.withColumn("found", _shingles(F.col("window"), F.size("window")))
    banded = windows.select("doc_id", "start", "length", "found", F.posexplode(_bands("found")).alias("band", "key"))
    same = (F.col("length") == F.col("template_length")) & (F.col("band") == F.col("template_band")) & (F.col("key") == F.col("template_key"))
    held = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return (
        banded.join(F.broadcast(templates), same)
        .select("doc_id", "license", "start", held.alias("containment")).where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("start").alias("word"))
    )
