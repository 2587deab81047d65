"""Amended filings compared with the filings they amend.

An amendment (``form`` ending ``/A``) repeats a company's reporting period
with some amounts changed.  Each amendment is paired with exactly one
original: the latest-landed non-amended filing of the same ticker and period
end (ties by location).  Pairing one to one keeps the comparison linear
however many copies a period has.  Amounts are compared per statement and
concept, taking each filing's greatest amount of the concept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root


def amendment_pairs(headers: DataFrame) -> DataFrame:
    """``amended, original`` locations; ``headers`` has ``location, symbol,
    end_date, form, modified``."""
    known = headers.where(F.col("symbol").isNotNull() & F.col("end_date").isNotNull())
    is_amendment = F.coalesce(F.trim(F.col("form")).endswith("/A"), F.lit(False))
    originals = known.where(~is_amendment).groupBy("symbol", "end_date").agg(
        F.max(F.struct("modified", "location")).getField("location").alias("original")
    )
    amended = known.where(is_amendment).select(F.col("location").alias("amended"), "symbol", "end_date")
    return amended.join(originals, ["symbol", "end_date"])


def amendment_changes(headers: DataFrame, numeric: DataFrame) -> DataFrame:
    """Per amendment: its original and how many concepts changed, appeared or vanished.

    Pairs are settled from headers alone.  Items are then read once and joined with
    the filings that are part of a pair, on either side.
    """
    checkpoint_root(headers.sparkSession)
    pairs = amendment_pairs(headers).checkpoint()
    sides = pairs.select("amended", F.inline(F.array(
        F.struct(F.col("amended").alias("location"), F.lit(True).alias("new")),
        F.struct(F.col("original").alias("location"), F.lit(False).alias("new")),
    )))
    amounts = numeric.where(F.col("concept").isNotNull() & F.col("amount").isNotNull()).select(
        "location", "statement", "concept", "amount"
    )
    compared = amounts.join(sides, "location").groupBy("amended", "statement", "concept").agg(
        F.max(F.when(F.col("new"), F.col("amount"))).alias("after"),
        F.max(F.when(~F.col("new"), F.col("amount"))).alias("before"),
    )
    per = compared.groupBy("amended").agg(
        F.count(F.lit(1)).alias("concepts"),
        F.count_if(F.col("after") != F.col("before")).alias("changed"),
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("after").isNull()).alias("removed"),
    )
    return pairs.join(per, "amended", "left").select(
        F.col("amended").alias("location"),
        F.col("original").alias("original_location"),
        "symbol",
        "end_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("concepts", "changed", "added", "removed")],
    )
