"""Common concepts for the concepts that companies invent.

Companies report some amounts under concepts of their own, which can't be compared.  Their
labels say what they mean, in words that labels of common concepts also use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root
from .identity import filer_of
from .similar_sets import similar_sets

COMMON_FILERS = 5
SIMILARITY = 0.5


def concept_words(items: DataFrame) -> DataFrame:
    """The usual words of each concept: those in at least half of its items' labels.

    Case, digits and punctuation don't count.  So a label that was mistyped, translated or
    extended in some filings changes nothing.  Also returns ``filers``, how many
    companies use the concept in the statement, and ``filer``, the least of them.
    """
    checkpoint_root(items.sparkSession)
    named = items.select("statement", "concept", "label", filer_of().alias("filer")).where("concept is not null and filer is not null")
    labels = named.groupBy("statement", "concept", "label", "filer").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_label = labels.groupBy("statement", "concept", "label").agg(F.sum("n").alias("n"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("label"), F.lit(r"(\p{L}+)")))
    per_word = per_label.select("statement", "concept", "n", F.explode(words).alias("word")).groupBy("statement", "concept", "word").agg(F.sum("n").alias("n"))
    per_filer = labels.groupBy("statement", "concept", "filer").agg(F.sum("n").alias("n"))
    concepts = per_filer.groupBy("statement", "concept").agg(F.sum("n").alias("items"), F.count(F.lit(1)).alias("filers"), F.min("filer").alias("filer"))
    usual = per_word.join(concepts, ["statement", "concept"]).where(2 * F.col("n") >= F.col("items"))
    return usual.groupBy("statement", "concept", "filers", "filer").agg(F.sort_array(F.collect_list("word")).alias("words"))


def map_custom_concepts(items: DataFrame, similarity: float = SIMILARITY, common_filers: int = COMMON_FILERS) -> DataFrame:
    """For each company's own concept the common one that its labels resemble most.

    A concept is a company's own if no other uses it in the statement, and common if
    ``common_filers`` do.  Both must be of one statement.  Of equally similar ones the one that
    more companies use is suggested, then the first by name.  Own concepts without a similar common one
    have no row.  ``shared_words`` tells what the two labels have in common.
    """
    concepts = concept_words(items).checkpoint()
    # The statement is part of each word, so only sets of one statement can meet.
    own_words = F.transform("words", lambda word: F.struct("statement", word.alias("word")))
    sets = concepts.select(F.struct("statement", "concept").alias("id"), own_words.alias("elements"), "filers")
    pairs = similar_sets(sets.where("filers = 1"), sets.where(F.col("filers") >= common_filers), similarity)
    own = concepts.select(F.struct("statement", "concept").alias("left_id"), "filer", "words")
    common = concepts.select(F.struct("statement", "concept").alias("right_id"), F.col("words").alias("common_words"), F.col("filers").alias("common_filers"))
    described = pairs.join(own, "left_id").join(common, "right_id")
    best = Window.partitionBy("left_id").orderBy(F.desc("similarity"), F.desc("common_filers"), "right_id.concept")
    return described.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        "filer", "left_id.statement", "left_id.concept", F.col("right_id.concept").alias("common_concept"), "similarity",
        F.array_intersect("words", "common_words").alias("shared_words"), "common_filers",
    )
