"""Typed conversions and period folders on odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.functions import paths as P
from ledgerspark.functions.values import report_date, report_year, to_amount


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.x for r in df.select(expr(F.col("v")).alias("x")).collect()]


def test_amounts(spark):
    values = ["1", "1.0", " 2.5 ", "-3", "+4", "1e3", "1.2345675", "N/A", "", None, "1.", ".5", "1,000", "9" * 33]
    got = one_column(spark, values, to_amount)
    assert got[:7] == [Decimal("1"), Decimal("1"), Decimal("2.5"), Decimal("-3"), Decimal("4"), Decimal("1000"),
                       Decimal("1.234568")]
    assert got[7:] == [None] * 7


def test_years_and_dates(spark):
    assert one_column(spark, ["2020", " 2020 ", "+2020", "2020.0", "FY20", "99999999999", None], report_year) == [
        2020, 2020, 2020, None, None, None, None]
    assert one_column(spark, ["2020-02-29", "2019-02-29", "2020-3-1", "2020-03-31 00:00:00", "20200331", None],
                      report_date) == [dt.date(2020, 2, 29), None, None, None, None, None]


def test_period_folders(spark):
    names = ["2020.QTR1", "2019_QTR3", "2020.QTR5", "2020.QTR0", "notes", "2020..QTR1", "20201QTR4", "x2020.QTR1"]
    assert one_column(spark, names, P.period_year) == [2020, 2019, None, None, None, None, 2020, None]
    assert one_column(spark, names, P.period_quarter) == [1, 3, None, None, None, None, 4, None]


def test_quarter_end_is_the_next_quarters_first_instant(spark):
    df = spark.createDataFrame([(2020, 4), (2021, 1)], "y int, q int")
    got = [r.e for r in df.select(P.quarter_end("y", "q").alias("e")).collect()]
    assert got == [dt.datetime(2021, 1, 1), dt.datetime(2021, 4, 1)]
