"""Jobs of ``(spark, tables_dir)`` that prepare the documents table for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import read_table
from . import decontamination as bench
from . import hard_negatives as hard
from . import licenses, lm_selection, main_text, mixing
from . import near_duplicates as near
from . import repeated_lines as lines
from . import repeated_passages as passages
from . import repetition, simhash, toxicity, whitening


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the group of near-duplicates it belongs to."""
    return near.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, shares and verdict of each document."""
    return repetition.repetition_rules(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = bench.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.sort_array(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    return mixing.source_mix(read_table(spark, tables_dir, "documents")).drop("source")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of line runs that the corpus already has."""
    return lines.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def likeness_to_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles those labelled as good than the corpus."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return lm_selection.cross_entropy_difference(read_table(spark, tables_dir, "documents"), good)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of each embedding, one row for each.

    Embeddings count in steps of 1/64 from one million up, so that sums are whole numbers.
    """
    vector = whitening.fixed_point("embedding", steps=64, offset=1_000_000)
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", vector.alias("vector")))
    by_component = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"))
    return by_component.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and the component of documents with similar ones."""
    found = simhash.similar_documents(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh embedding has the next label, as an example of labels that disagree with the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), hard.whole_steps("embedding", 256).alias("vector"))
    return hard.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
