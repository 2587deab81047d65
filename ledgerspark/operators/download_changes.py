"""Amounts that a later download of the archive corrected, added or withdrew."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import to_amount
from .statements import flatten_statements

_THOUSAND = "thousand "


def in_thousands(value: Column) -> Column:
    """The amount that a number counts in thousands; its exponent is raised, so that only the result is rounded."""
    text = F.trim(value)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    return F.when(to_amount(text).isNotNull(), to_amount(F.concat(F.regexp_extract(text, r"^([^eE]*)", 1), F.lit("e"), (exponent + 3).cast("string"))))


def comparable_amounts(items: DataFrame) -> DataFrame:
    """``location, statement, concept, unit, amount`` in whole units, whichever unit was filed."""
    unit = F.translate(F.trim("unit"), string.ascii_uppercase, string.ascii_lowercase)
    scaled = F.coalesce(unit.startswith(_THOUSAND), F.lit(False))
    amounts = items.select(
        "location", "statement", "concept",
        F.when(scaled, F.substr(unit, F.lit(len(_THOUSAND) + 1))).otherwise(unit).alias("unit"),
        F.when(scaled, in_thousands(F.col("value"))).otherwise(to_amount("value")).alias("amount"),
    )
    return amounts.where("concept is not null and amount is not null")


def download_changes(entries: DataFrame, update: DataFrame) -> DataFrame:
    """Each item whose distinct amounts differ ``before`` and ``after`` the download.

    ``change`` is ``added``, ``removed`` or ``changed``.  Only filings that the download holds can
    change, so all others are left out before anything is grouped.  Filings sent again with the same
    amounts, in whatever unit or order, give no rows; a withdrawn filing's items are removed.
    """
    sent = update.select(update["path"].alias("location"))
    before = comparable_amounts(flatten_statements(entries).join(sent, "location", "left_semi")).withColumn("new", F.lit(False))
    after = comparable_amounts(flatten_statements(update)).withColumn("new", F.lit(True))
    # A group is one concept of one filing, which bounds the sets.
    sets = before.unionByName(after).groupBy("location", "statement", "concept", "unit").agg(
        F.sort_array(F.collect_set(F.when(~F.col("new"), F.col("amount")))).alias("before"),
        F.sort_array(F.collect_set(F.when(F.col("new"), F.col("amount")))).alias("after"),
    )
    change = F.when(F.size("before") == 0, "added").when(F.size("after") == 0, "removed").otherwise("changed")
    return sets.where("before <> after").select("location", "statement", "concept", "unit", change.alias("change"), "before", "after")
