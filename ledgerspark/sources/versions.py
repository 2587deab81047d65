"""Tables that are replaced as a whole while others read them.

Each version of a table has its own folder (``root/v=<n>``).  A version becomes live
only when its empty commit marker ``_COMMITTED_<n>`` appears, which happens after it is
completely written; readers take the highest committed version.  A reader therefore
sees either the old or the new table, never a mix, and a run that dies half-way leaves
the old one live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import fs

COMMIT_PREFIX = "_COMMITTED_"
CLAIM_PREFIX = "_CLAIMED_"


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version of the store, or None for an empty store."""
    versions = [
        int(n[len(COMMIT_PREFIX):]) for n in fs.list_names(spark, root)
        if n.startswith(COMMIT_PREFIX) and n[len(COMMIT_PREFIX):].isdigit()
    ]
    return max(versions) if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(table: DataFrame, root: str) -> int:
    """Write ``table`` as a new version that readers don't see yet.

    A version number is claimed by creating its marker file, so two runs at once
    never write to one folder.
    """
    spark = table.sparkSession
    current = current_version(spark, root)
    version = 0 if current is None else current + 1
    while not fs.touch(spark, f"{root.rstrip('/')}/{CLAIM_PREFIX}{version}"):
        version += 1
    table.write.parquet(version_path(root, version))
    return version


def publish_version(spark: SparkSession, root: str, version: int) -> None:
    """Point readers at a completely written version."""
    fs.touch(spark, f"{root.rstrip('/')}/{COMMIT_PREFIX}{version}")


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """One version of the table, the live one unless named."""
    return spark.read.parquet(version_path(root, current_version(spark, root) if version is None else version))
