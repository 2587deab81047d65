"""From documents to a training mix.

Each stage of ``STAGES`` takes the session, the documents that the stage before it kept
and the folder of the tables, and returns the documents to go on with.  ``run`` applies
them to the ``documents`` table.  Every stage's documents are written before the next one
reads them, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.decontamination import drop_contaminated
from ledgerspark.llm.mixing import mixed_documents
from ledgerspark.llm.near_duplicates import drop_near_duplicates
from ledgerspark.llm.repeated_lines import remove_repeated_lines
from ledgerspark.llm.toxicity import drop_toxic
from ledgerspark.plans.partitioning import scratch_path
from ledgerspark.plans.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one has."""
    return remove_repeated_lines(docs).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by ``copy``."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
