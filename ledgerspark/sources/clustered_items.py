"""Line items stored so that looking up one ticker or one concept opens few files.

Rows are sorted into bands of tickers, and within a band by concept.  A ticker lies in one
band, hence in the few files that it has; a concept lies in one or two files of each band.
Readers filter the table as usual: Spark skips files by the least and greatest values in their footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root

LOOKUPS = ("symbol", "concept")


def write_clustered_items(items: DataFrame, path: str, files: int = 64) -> None:
    """Store line items in ``files`` files, in as many bands as a band has files.

    Bands have equal numbers of items.  They are cut by counts per ticker, which are few (one for each listed company).
    """
    bands = max(1, round(files**0.5))
    per_symbol = items.where("symbol is not null").groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("symbol")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy())
    cut = per_symbol.select("symbol", F.floor(before * bands / total).cast("int").alias("band"))
    # The other columns let a concept of many items span several files.
    order = ["band", "concept", "symbol", "location", "statement", "label", "value"]
    placed = items.join(cut, "symbol", "left").repartitionByRange(files, *order).sortWithinPartitions(*order)
    placed.select(*items.columns).write.mode("overwrite").parquet(path)


def items_per_file(stored: DataFrame, column: str) -> DataFrame:
    """How many items (``n``) each ``file`` of the table has of each ``value`` of ``column``."""
    present = stored.where(F.col(column).isNotNull())
    return present.groupBy(F.input_file_name().alias("file"), F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def files_to_open(spark: SparkSession, path: str) -> DataFrame:
    """How many ``items`` each ticker and each concept has in the stored table, and how many ``files`` its lookup opens.

    A lookup opens the files whose least and greatest value enclose the wanted one.
    """
    stored = spark.read.parquet(path)
    checkpoint_root(spark)
    found = None
    for column in LOOKUPS:
        # Spark sorts rows to find the least and greatest text, so it gets each file's values counted, not all items.
        # The checkpoint keeps it from leaving out the count.
        counted = items_per_file(stored, column).checkpoint()
        values = counted.groupBy("value").agg(F.sum("n").alias("items"))
        ends = counted.groupBy("file").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        # One row for each file of the table.
        spans = [(r.least, r.greatest) for r in ends.collect()]
        files = F.lit(0).cast("long")
        if spans:
            table = F.array(*[F.struct(F.lit(least).alias("least"), F.lit(greatest).alias("greatest")) for least, greatest in spans])
            files = F.size(F.filter(table, lambda span: (span["least"] <= F.col("value")) & (F.col("value") <= span["greatest"]))).cast("long")
        rows = values.select(F.lit(column).alias("by"), "value", "items", files.alias("files"))
        found = rows if found is None else found.union(rows)
    return found
