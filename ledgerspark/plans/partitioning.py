"""Partitioning and materialisation helpers shared by the jobs.

These helpers keep plans scale-aware without hand-scheduling what Catalyst
already does: they spread documents when asked to and pick where lineage is cut.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Session setting with the number of partitions that documents are spread over before parsing.
SPREAD_SETTING = "spark.ledgerspark.spreadPartitions"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over as many partitions as ``SPREAD_SETTING`` says; off by default.

    An archive stored as few large row groups scans in a handful of tasks,
    which leaves JSON parsing on few cores.  Spreading it shuffles all file
    content, so it is for the caller to ask for.  Hashing on ``key`` (unique per
    row) keeps the spread deterministic, so a retried task sees the same rows.
    """
    partitions = int(df.sparkSession.conf.get(SPREAD_SETTING, "0"))
    if df.isStreaming or not partitions:
        return df
    spread = df.repartition(partitions, key)
    # Catalyst pushes deterministic filters through a repartition; a filter on
    # parsed content would then run before the spread, in the few scan tasks.
    # Predicates are not pushed through an observation, which also counts the
    # rows spread.
    return spread.observe(f"spread_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  A
    session running in local mode without the setting gets a fresh folder of
    its own, since its only executor is the local machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        d = tempfile.mkdtemp(prefix="ledgerspark-checkpoint-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for intermediate tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
