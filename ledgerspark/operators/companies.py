"""Companies over time: amounts as known at a time, trailing years, ratios and units.

A company is a filer, the ten digits that lead its file names, so a new ticker changes
nothing.  Windows run over a company's periods or filing times, never over its items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.partitioning import checkpoint_root
from .identity import filer_of
from .ordinals import ordinals_within_groups

REVENUE, INCOME = "acct_RevenueTotal", "acct_NetIncome"
ASSETS, LIABILITIES, EQUITY = "acct_AssetsTotal", "acct_LiabilitiesTotal", "acct_EquityTotal"

FACT = ["filer", "end_date", "statement", "concept"]
_FILING_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def filed_amounts(numeric: DataFrame) -> DataFrame:
    """Each fact's amount at each time it was filed; of several at once the greatest counts."""
    time = F.when(F.col("filed").rlike(_FILING_TIME), F.concat("filed", F.lit("Z")).try_cast("timestamp"))
    filed = numeric.select(filer_of().alias("filer"), *FACT[1:], "amount", time.alias("valid_from")).dropna()
    return filed.groupBy(*FACT, "valid_from").agg(F.max("amount").alias("amount"))


def fact_versions(numeric: DataFrame) -> DataFrame:
    """Every version of each reported amount and the time in which it was the latest known.

    ``numeric`` carries ``end_date`` and ``filed``, the filing time in UTC as text.  A fact
    is one filer's concept in one statement and period.  Amounts filed again unchanged
    start no version; of several filed at once the greatest counts.
    """
    in_time = Window.partitionBy(*FACT).orderBy("valid_from")
    changed = filed_amounts(numeric).withColumn("before", F.lag("amount").over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("amount"))
    )
    return changed.select(*FACT, "amount", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def trailing_year_amounts(numeric: DataFrame) -> DataFrame:
    """A company's amount over the last twelve months at each reported period end.

    ``numeric`` carries ``end_date``, ``form`` and ``filed``.  An annual filing (form 10-K)
    gives the amount itself.  A later quarter takes the last annual amount, adds the
    quarters since, and takes off the same quarters of the year before; it is null when one
    is missing.  A period's row comes from the filing that was filed last.
    """
    period = ["filer", "concept", "year", "month"]
    filings = numeric.select(
        filer_of().alias("filer"), "concept", F.year("end_date").alias("year"), F.month("end_date").alias("month"),
        F.struct(
            "filed", "location", "amount", "symbol", F.coalesce(F.col("form").startswith("10-K"), F.lit(False)).alias("annual")
        ).alias("filing"),
    ).where(F.col("filer").isNotNull() & F.col("year").isNotNull() & F.col("concept").isNotNull() & F.col("filing.amount").isNotNull())
    rows = filings.groupBy(*period).agg(F.max("filing").alias("filing")).select(
        *period, "filing.symbol", "filing.annual", "filing.amount", (F.col("year") * 12 + F.col("month")).alias("m")
    )

    def earlier(column: str, months: int) -> Column:
        return F.max(column).over(Window.partitionBy("filer", "concept").orderBy("m").rangeBetween(-months, -months))

    def since_annual(months: int) -> Column:
        total = earlier("amount", months)
        for back in range(0, months, 3):
            year_before = F.when(~earlier("annual", back + 12), earlier("amount", back + 12))
            total = total + (earlier("amount", back) if back else F.col("amount")) - year_before
        return total

    trailing = F.when(F.col("annual"), F.col("amount"))
    for months in (3, 6, 9):
        trailing = trailing.when(earlier("annual", months), since_annual(months))
    return rows.select(*period, "symbol", "annual", "amount", trailing.cast("decimal(38,6)").alias("trailing"))


def company_ratios(trailing: DataFrame) -> DataFrame:
    """Margin, return, debt and growth of each company, ranked among all of a quarter.

    ``percentile`` is the share of companies' values of that quarter that are smaller.
    Ranks come from range partitions, so no task holds a whole quarter.
    """

    def of(concept: str, column: str) -> Column:
        return F.max(F.when(F.col("concept") == concept, F.col(column))).cast("double")

    amounts = trailing.groupBy("filer", "year", "month").agg(
        of(REVENUE, "trailing").alias("revenue"), of(INCOME, "trailing").alias("income"),
        of(ASSETS, "amount").alias("assets"), of(LIABILITIES, "amount").alias("liabilities"), of(EQUITY, "amount").alias("equity"),
    )
    year_before = Window.partitionBy("filer").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    amounts = amounts.withColumn("revenue_before", F.max("revenue").over(year_before))
    ratios = {
        "net_margin": F.try_divide("income", "revenue"),
        "return_on_equity": F.try_divide("income", "equity"),
        "debt_ratio": F.try_divide("liabilities", "assets"),
        "revenue_growth": F.try_divide("revenue", "revenue_before") - 1,
    }
    # Adding zero turns a negative zero into the zero that it equals.
    pairs = F.array(*[F.struct(F.lit(n).alias("ratio"), (v + F.lit(0.0)).alias("value")) for n, v in ratios.items()])
    quarter = ["ratio", "year", "quarter"]
    values = amounts.select("filer", "year", "month", F.ceil(F.col("month") / 3).cast("int").alias("quarter"), F.inline(pairs))
    values = values.where(F.col("value").isNotNull()).withColumn("order", F.struct("value", "filer", "month"))
    ranked = ordinals_within_groups(values, quarter, "order", "position")
    smaller = ranked.groupBy(*quarter, "value").agg(F.min("position").alias("smaller"))
    total = ranked.groupBy(*quarter).agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(smaller, [*quarter, "value"]).join(total, quarter).select(
        "filer", "year", "month", "ratio", "value", (F.col("smaller") / F.col("total")).alias("percentile")
    )


def concept_units_by_filer(items: DataFrame) -> DataFrame:
    """Units in which each company reports each concept, and when it last switched.

    ``items`` carries the folder's ``year`` and ``quarter``.  Letter case and spaces around
    a unit don't count.  A switch is a period whose units differ from those of the last
    earlier period with the concept.

    All steps follow one order of the items, so a task sorts its items once and holds one concept's periods besides.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    unit = F.translate(F.trim("unit"), letters, letters.lower())
    used = items.select(filer_of().alias("filer"), "concept", "year", "quarter", unit.alias("unit")).dropna()
    in_period = Window.partitionBy("filer", "concept", "year", "quarter").orderBy("unit")
    in_time = Window.partitionBy("filer", "concept").orderBy("year", "quarter")
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    per_period = used.repartition("filer", "concept").select(
        "filer", "concept", "year", "quarter", F.row_number().over(in_period).alias("number"),
        F.sort_array(F.collect_set("unit").over(in_period.rowsBetween(*everything))).alias("units"),
    ).where("number = 1")
    before = F.lag("units").over(in_time)
    switches = per_period.withColumn("switched", F.when(before != F.col("units"), F.struct("year", "quarter")))
    whole = in_time.rowsBetween(*everything)
    per_concept = switches.select(
        "filer", "concept", F.sort_array(F.array_distinct(F.flatten(F.collect_set("units").over(whole)))).alias("units"),
        F.count("switched").over(whole).alias("switches"), F.max("switched").over(whole).alias("last"),
        F.lead("year").over(in_time).alias("later"),
    ).where("later is null")
    return per_concept.select(
        "filer", "concept", "units", "switches",
        F.col("last.year").alias("switch_year"), F.col("last.quarter").alias("switch_quarter"),
    )


def facts_as_of(numeric: DataFrame) -> DataFrame:
    """What was known about each company at the end of each day on which it filed.

    ``numeric`` carries ``end_date`` and ``filed`` (see ``fact_versions``).  Each concept that the
    company had filed by then has the amount of the latest period, in its latest version.  ``carried`` tells that
    the day's filings don't hold it.

    An amount is repeated for just the days until the next one is filed.  A company's filing days are one list, joined to
    its amounts concept by concept: amounts are shuffled before they are repeated, and no task gets a whole company.
    """
    checkpoint_root(numeric.sparkSession)
    series = ["filer", "statement", "concept"]
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("valid_from") / 86_400).cast("int"))
    filed = filed_amounts(numeric).select(
        *series, utc_day.alias("since"), F.struct("end_date", "valid_from", "amount").alias("latest")
    ).checkpoint()
    days = filed.select("filer", "since").distinct().groupBy("filer").agg(F.sort_array(F.collect_list("since")).alias("days"))
    series_days = filed.select(*series).distinct().join(days, "filer")
    in_time = Window.partitionBy(*series).orderBy("since")
    # Dealt out once for the latest amount of each day, the order in time and the join.
    known = filed.repartition(*series).groupBy(*series, "since").agg(F.max("latest").alias("latest")).select(
        *series, "since", F.lead("since").over(in_time).alias("next"), F.max("latest").over(in_time).alias("known"), "latest"
    )
    first = F.array_position("days", F.col("since"))
    end = F.coalesce(F.array_position("days", F.col("next")), F.size("days") + 1)
    spread = known.join(series_days, series).select(
        *series, "known.end_date", "known.amount", "since", (F.col("latest.end_date") < F.col("known.end_date")).alias("older"),
        F.explode(F.slice("days", first.cast("int"), (end - first).cast("int"))).alias("day"),
    )
    return spread.select(
        "filer", "day", "statement", "concept", "end_date", "amount", (F.col("older") | (F.col("day") > F.col("since"))).alias("carried")
    )
