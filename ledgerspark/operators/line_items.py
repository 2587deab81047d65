"""Analytics over deduplicated line items.

Inputs are line-item rows (``location, symbol, statement, concept, label,
unit, value`` and, where amounts matter, ``amount decimal(38,6)``).  All
aggregations are plain grouped aggregates, so Spark combines map-side before
the shuffle; a concept reported by every filing costs one partial row per
task, not one group in one task.

Where filings are counted, ``first`` is true on one item of each filing and
counted key (``flatten_statements(first_of=...)``), so no row is shuffled by filing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root, scratch_path


def concept_frequency(items: DataFrame) -> DataFrame:
    """Filings, tickers and items per (statement, concept).

    ``first`` marks one item per filing, statement and concept.  Items are
    counted per ticker first, so each ticker is one row of the final count.
    """
    per_ticker = items.where(F.col("concept").isNotNull()).groupBy("statement", "concept", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("first").alias("filings")
    )
    return per_ticker.groupBy("statement", "concept").agg(
        F.sum("filings").alias("filings"),
        F.count("symbol").alias("tickers"),
        F.sum("n").alias("items"),
    )


def label_variants(items: DataFrame) -> DataFrame:
    """Each concept's labels with items, filings and share of the concept's items.

    ``first`` marks one item per filing, concept and label.  Labels are free
    text, so a concept's labels never meet in one task: totals are joined back.
    """
    checkpoint_root(items.sparkSession)
    per_label = items.where(F.col("concept").isNotNull()).groupBy("concept", "label").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("first").alias("filings")
    ).checkpoint()
    totals = per_label.groupBy("concept").agg(F.sum("items").alias("total"))
    return per_label.join(totals, "concept").select(
        "concept", "label", "items", "filings", (F.col("items") / F.col("total")).cast("double").alias("share")
    )


def unit_inventory(items: DataFrame) -> DataFrame:
    """Distinct units per concept, with item and null-unit counts."""
    per_unit = items.where(F.col("concept").isNotNull()).groupBy("concept", "unit").agg(F.count(F.lit(1)).alias("n"))
    return per_unit.groupBy("concept").agg(
        F.sort_array(F.collect_list("unit")).alias("units"),
        F.sum("n").cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(F.col("unit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_units"),
    )


def conflicting_values(numeric: DataFrame) -> DataFrame:
    """(filing, statement, concept) reported with two or more distinct amounts.

    ``first`` and ``last`` mark the items of each filing, statement and concept.
    An item that is both is alone and conflicts with none, so only the few
    concepts that a filing repeats are shuffled.
    """
    repeated = numeric.where(~(F.col("first") & F.col("last")))
    agg = repeated.where(F.col("concept").isNotNull() & F.col("amount").isNotNull()).groupBy(
        "location", "statement", "concept"
    ).agg(
        F.countDistinct("amount").alias("amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.where(F.col("amounts") >= 2)


def non_numeric_values(numeric: DataFrame) -> DataFrame:
    """Counts of value texts that are not numbers, by concept and text.

    ``first`` marks one item per filing, concept and value.
    """
    return numeric.where(F.col("amount").isNull()).groupBy("concept", "value").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("first").alias("filings")
    )


def filer_specific_concepts(items: DataFrame) -> DataFrame:
    """Concepts reported under exactly one ticker: the filer's own extensions.

    ``first`` marks one item per filing and concept.  Items are reduced per
    (concept, ticker) first.  A concept with one ticker is one such row, so its
    least values are that row's.
    """
    valid = items.where(F.col("concept").isNotNull() & F.col("symbol").isNotNull())
    per_symbol = valid.groupBy("concept", "symbol").agg(
        F.count_if("first").alias("filings"),
        F.sort_array(F.collect_set("statement")).alias("statements"),
    )
    per_concept = per_symbol.groupBy("concept").agg(
        F.count(F.lit(1)).alias("symbols"),
        *[F.min(c).alias(c) for c in ("symbol", "filings", "statements")],
    )
    return per_concept.where(F.col("symbols") == 1).select("concept", "symbol", "filings", "statements")


def approx_concept_value_quantiles(numeric: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Item count and approximate median and 90th percentile amount per concept.

    ``percentile_approx`` keeps a bounded sketch per concept and merges them
    across tasks; its rank error is at most ``items / accuracy``.
    """
    valid = numeric.where(F.col("concept").isNotNull() & F.col("amount").isNotNull())
    agg = valid.groupBy("concept").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("concept", "items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def concept_time_series(numeric: DataFrame, ticker: str, concept: str) -> DataFrame:
    """One ticker's amounts of one concept over its periods, in time order.

    ``numeric`` must carry the filing's folder ``year`` and ``quarter``.
    """
    rows = numeric.where((F.col("symbol") == F.lit(ticker)) & (F.col("concept") == F.lit(concept)))
    return rows.select("year", "quarter", "location", "statement", "amount").orderBy(
        "year", "quarter", "location", "statement"
    )


def quarter_over_quarter_change(numeric: DataFrame, concept: str) -> DataFrame:
    """Per ticker and period, a concept's greatest amount and its change from
    the ticker's previous period with an amount.

    The window runs over one row per ticker and period, so a ticker with many
    filings still contributes only one row per quarter to it.
    """
    per_period = numeric.where(
        (F.col("concept") == F.lit(concept)) & F.col("amount").isNotNull() & F.col("symbol").isNotNull()
    ).groupBy("symbol", "year", "quarter").agg(F.max("amount").alias("amount"))
    w = Window.partitionBy("symbol").orderBy("year", "quarter")
    prev = per_period.select(
        "symbol", "year", "quarter", "amount",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("quarter").over(w).alias("prev_quarter"),
        F.lag("amount").over(w).alias("prev_amount"),
    )
    return prev.withColumn("change", (F.col("amount") - F.col("prev_amount")).cast("decimal(38,6)"))


def restated_values(numeric_with_header: DataFrame) -> DataFrame:
    """Items of one ticker and reported period end whose amount differs between filings."""
    rows = numeric_with_header.where(
        F.col("symbol").isNotNull() & F.col("end_date").isNotNull() & F.col("amount").isNotNull()
    )
    agg = rows.groupBy("symbol", "end_date", "statement", "concept").agg(
        F.countDistinct("location").alias("filings"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    # Two or more distinct amounts exactly when the least and greatest differ.
    return agg.where((F.col("filings") >= 2) & (F.col("min_amount") < F.col("max_amount")))


def period_mismatch(headers: DataFrame) -> DataFrame:
    """How a filing's reported period relates to the folder it was filed in.

    ``headers`` carries ``location, ticker, year, quarter, report_year,
    end_date``; ``lag_quarters`` counts quarters from the period end to the
    folder's quarter.
    """
    end_q = F.year("end_date") * 4 + F.quarter("end_date")
    return headers.select(
        "location", "ticker", "year", "quarter", "report_year", "end_date",
        ((F.col("year") * 4 + F.col("quarter")) - end_q).cast("int").alias("lag_quarters"),
        (F.col("report_year") != F.col("year")).alias("year_differs"),
    )


def value_anomaly_scores(numeric: DataFrame, min_history: int = 3) -> DataFrame:
    """Score each amount against the same ticker's earlier periods of that concept.

    Amounts are first summarised per (ticker, concept, period), so the history
    window runs over quarters, not items.  The score is the z-score of the amount
    against all amounts of earlier periods; it is null until ``min_history``
    earlier amounts exist or when they do not vary.

    Periods are combined by their distance from the history's first mean, which
    keeps the variance of large amounts exact enough.
    """
    # Stored before they are filtered: a filter on the symbol would be pushed below the parse and
    # parse each document twice.  The history reads only some of the stored columns.
    stored = scratch_path(numeric.sparkSession, "amounts")
    numeric.select("symbol", "concept", "year", "quarter", "location", "statement", "amount").write.parquet(stored)
    rows = numeric.sparkSession.read.parquet(stored).where(
        F.col("symbol").isNotNull() & F.col("concept").isNotNull() & F.col("amount").isNotNull()
    )
    x = F.col("amount").cast("double")
    per_period = rows.groupBy("symbol", "concept", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var"),
        F.min("amount").alias("least"), F.max("amount").alias("greatest"),
    )
    in_time = Window.partitionBy("symbol", "concept").orderBy("year", "quarter")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    shifted = per_period.withColumn("base", F.first("mean").over(in_time)).withColumn("d", F.col("mean") - F.col("base"))
    history = shifted.select(
        "symbol", "concept", "year", "quarter", "base",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("hist_n"),
        F.sum(F.col("n") * F.col("d")).over(before).alias("s"),
        F.sum(F.col("n") * (F.col("var") + F.col("d") * F.col("d"))).over(before).alias("ss"),
        (F.min("least").over(before) < F.max("greatest").over(before)).alias("varies"),
    )
    shift = F.try_divide(F.col("s"), F.col("hist_n").cast("double"))
    var = F.try_divide(F.col("ss") - F.col("s") * shift, (F.col("hist_n") - 1).cast("double"))
    stats = history.select(
        "symbol", "concept", "year", "quarter", "hist_n", (F.col("base") + shift).alias("hist_mean"),
        F.when(F.col("varies"), F.sqrt(F.greatest(var, F.lit(0.0)))).when(F.col("hist_n") > 1, 0.0).alias("hist_std"),
    )
    scored = rows.join(stats, ["symbol", "concept", "year", "quarter"])
    z = F.when(
        (F.col("hist_n") >= min_history) & (F.col("hist_std") > 0),
        F.try_divide(x - F.col("hist_mean"), F.col("hist_std")),
    )
    return scored.select(
        "symbol", "concept", "year", "quarter", "location", "statement", "amount",
        F.col("hist_n").cast("bigint").alias("history"), "hist_mean", "hist_std", z.alias("score"),
    )


def concept_coverage_by_period(items: DataFrame) -> DataFrame:
    """Share of each period's readable filings that report a concept.

    ``items`` carries ``year`` and ``quarter``, one row without a statement per
    filing, and ``first`` on one item per filing, statement and concept.
    """
    checkpoint_root(items.sparkSession)
    counted = items.groupBy("year", "quarter", "statement", "concept").agg(
        F.count_if("first").alias("filings")
    ).checkpoint()
    totals = counted.where(F.col("statement").isNull()).select("year", "quarter", F.col("filings").alias("period_filings"))
    return counted.where(F.col("concept").isNotNull()).join(totals, ["year", "quarter"]).select(
        "year", "quarter", "statement", "concept", "filings", "period_filings",
        (F.col("filings") / F.col("period_filings")).cast("double").alias("coverage"),
    )
