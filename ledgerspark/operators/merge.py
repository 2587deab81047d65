"""Upserting a fresh catalog into a stored one, with atomic replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import catalog_store as S
from ..sources import versions as V


def merge_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """What each location does when ``fresh`` replaces ``stored``.

    ``insert`` (only fresh), ``delete`` (only stored), ``update`` (some stored
    row differs from the fresh row, null-safe) or ``unchanged``.  Repeated
    stored rows count once.  Values are the fresh row's, null for deletes.
    """
    s = stored.select(*S.CATALOG_COLUMNS).distinct().alias("s")
    f = fresh.select(*S.CATALOG_COLUMNS).alias("f")
    differs = ~(
        F.col("s.ticker").eqNullSafe(F.col("f.ticker"))
        & F.col("s.year").eqNullSafe(F.col("f.year"))
        & F.col("s.quarter").eqNullSafe(F.col("f.quarter"))
        & F.col("s.json_id").eqNullSafe(F.col("f.json_id"))
    )
    per_stored = s.join(f, F.col("s.location") == F.col("f.location"), "left").groupBy(F.col("s.location").alias("location")).agg(
        F.max(F.when(F.col("f.location").isNotNull(), differs)).alias("differs")
    ).alias("d")
    joined = fresh.select(*S.CATALOG_COLUMNS).alias("f").join(per_stored, F.col("f.location") == F.col("d.location"), "full_outer")
    change = (
        F.when(F.col("d.location").isNull(), "insert")
        .when(F.col("f.location").isNull(), "delete")
        .when(F.col("d.differs"), "update")
        .otherwise("unchanged")
    )
    return joined.select(
        F.coalesce(F.col("f.location"), F.col("d.location")).alias("location"),
        change.alias("change"),
        F.col("f.json_id"), F.col("f.ticker"), F.col("f.year"), F.col("f.quarter"),
    )


def merge_into_store(stored: DataFrame, fresh: DataFrame, root: str) -> DataFrame:
    """Upsert ``fresh`` into the versioned store at ``root`` (seeded with
    ``stored`` when empty) and return the per-location changes.

    After the merge the live version equals the fresh catalog, that is the
    change report without its ``delete`` rows.
    """
    spark = fresh.sparkSession
    if V.current_version(spark, root) is None:
        V.publish_version(spark, root, V.write_version(stored.select(*S.CATALOG_COLUMNS), root))
    live = V.read_version(spark, root)
    version = V.write_version(fresh.select(*S.CATALOG_COLUMNS), root)
    V.publish_version(spark, root, version)
    return merge_changes(live, V.read_version(spark, root, version))
