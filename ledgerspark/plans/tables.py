"""Locating the input tables of a job.

Jobs take the folder that holds the tables; each table is ``<name>.parquet``
inside it.  Reference SQL in the job modules uses the same table names, so a
test can register the Parquet files as views under those names and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.archive import read_archive


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def archive_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, "archive_entries"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
