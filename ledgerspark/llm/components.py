"""Connected components of links between documents, wholly as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the least id of its component.

    ``links`` has two id columns, ``a`` and ``b``.  Every id starts with its own
    label; each round takes the least label among its neighbours and then the
    label of that label, which halves long chains.  Labels only fall, so the loop
    ends when a round changes none.  Rounds are checkpointed, and their tables are merged, as
    tables broadcast in every round would pile up in the driver.  Returns ``id`` and
    ``label``; ids without a link aren't listed.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "label").hint("merge"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        )
        lower = labels.join(near.hint("merge"), "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = lower.select(F.col("id").alias("label"), F.col("label").alias("further"))
        moved = lower.join(jump.hint("merge"), "label", "left").select(
            "id", "old", F.least("label", F.coalesce("further", "label")).alias("label")
        ).checkpoint()
        labels = moved.select("id", "label")
        if moved.where("label < old").isEmpty():
            return labels
