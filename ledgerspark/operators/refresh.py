"""Line items of an archive and a later download of it.

Each entry of the download replaces the archive's entry with the same path or is new.
Replaced filings are left out by their line items, so no document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources import versions as V
from .statements import flatten_statements


def without_replaced(items: DataFrame, update: DataFrame) -> DataFrame:
    """``items`` of filings that the download doesn't hold."""
    return items.join(update.select(update["path"].alias("location")), "location", "left_anti").select(items.columns)


def updated_items(entries: DataFrame, update: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Line items of the archive as it stands after the download."""
    return without_replaced(flatten_statements(entries, extra=extra), update).unionByName(flatten_statements(update, extra=extra))


def refresh_line_items(root: str, update: DataFrame) -> DataFrame:
    """Bring the stored line-item table at ``root`` up to date and return it.

    Only filings in the download are parsed.  The refreshed table is a new version, so
    readers see the old or the new one; the same download again changes nothing.
    """
    spark = update.sparkSession
    stored = V.read_version(spark, root)
    version = V.write_version(without_replaced(stored, update).unionByName(flatten_statements(update)), root)
    V.publish_version(spark, root, version)
    return V.read_version(spark, root, version)
