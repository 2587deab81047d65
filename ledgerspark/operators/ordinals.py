"""Gap-free ordinals within groups, computed without funnelling a group into one task.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of a group
to a single task.  When one group (a period folder, say) holds a large share
of all rows that task becomes the job.  Instead the rows are range-partitioned
on ``(g, k)`` so a big group spans many tasks; each task knows the position of
its rows inside its own partition, and a tiny table of per-partition group
counts turns those positions into global ordinals.  The offsets table has at
most ``partitions + groups`` rows, which bounds what is broadcast.

The positioned rows are checkpointed to the session's checkpoint folder
before they are read twice (once for the counts, once for the ordinals):
both reads then see the very same partitions, and a lost executor cannot
make the two disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root, shuffle_partitions

# monotonically_increasing_id puts the partition id in the upper 31 bits.
_PARTITION_SHIFT = 33


def ordinals_within_groups(df: DataFrame, group_cols: list[str], order_col: str,
                           out_col: str = "json_id", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based rank of ``order_col`` within ``group_cols``.

    ``order_col`` must be unique within a group (ties would make ranks
    arbitrary) and ``group_cols`` must be non-null.  Ordering is binary
    (UTF-8 byte order for strings).  The output stays range-partitioned on
    ``(group_cols, order_col)``, which suits a write partitioned by group.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    checkpoint_root(spark)
    ordered = (
        df.repartitionByRange(n, *group_cols, order_col)
        .sortWithinPartitions(*group_cols, order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT))
        .checkpoint(eager=True)
    )
    segments = ordered.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_part", *group_cols, "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    joined = ordered.join(F.broadcast(offsets), on=["_part", *group_cols], how="inner")
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint")).drop(
        "_part", "_pos", "_first", "_offset"
    )
