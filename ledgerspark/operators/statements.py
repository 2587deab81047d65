"""Statements of readable filings flattened into line items.

Line-item columns: ``location, symbol, statement, concept, label, unit,
value``, all text.  ``statement`` is ``bs`` (balance sheet), ``cf`` (cash flow)
or ``ic`` (income statement).  Items repeated inside one statement of one
filing are removed; the same item in two filings or two statements is kept
in each.

Because every filing's items arrive in one parsed row, the per-filing
distinct is ``array_distinct`` inside that row.  No line item is shuffled to
deduplicate, however many filings or items the archive holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import filing_json as J
from ..functions.values import report_date, report_year, to_amount
from ..sources.filings import readable_filings

LINE_ITEM_COLUMNS = ["location", "symbol", "statement", "concept", "label", "unit", "value"]
PIVOT_CONCEPTS = {
    "assets_total": "acct_AssetsTotal",
    "liabilities_total": "acct_LiabilitiesTotal",
    "equity_total": "acct_EquityTotal",
    "revenue_total": "acct_RevenueTotal",
    "net_income": "acct_NetIncome",
}


def _items_of(doc: Column, statement: str) -> Column:
    """A statement's elements as text structs; a null element becomes an
    all-null item so it compares equal to one."""
    arr = J.statement_elements(doc, statement)
    return F.transform(arr, lambda e: F.struct(*[J.item_text(e, n).alias(n) for n in J.ITEM_FIELDS]))


def _tag(statement: str):
    """Element function adding the statement name to an item."""
    return lambda e: F.struct(F.lit(statement).alias("statement"), *[e.getField(n).alias(n) for n in J.ITEM_FIELDS])


def _has_concept(concept: str):
    return lambda e: e.getField("concept") == F.lit(concept)


def _marked(items: Column, key: tuple[str, ...]) -> Column:
    """Items of one filing with ``first`` and ``last``: true on the first and the last
    item of each combination of ``key`` fields.  ``items`` is sorted by them."""

    def mark(e: Column, i: Column) -> Column:
        def differs(other: Column) -> Column:
            same = [e.getField(c).eqNullSafe(other.getField(c)) for c in key]
            return other.isNull() | ~reduce(lambda a, b: a & b, same)

        return F.struct(
            *[e.getField(c).alias(c) for c in LINE_ITEM_COLUMNS[2:]],
            differs(F.get(items, i - 1)).alias("first"),
            differs(F.get(items, i + 1)).alias("last"),
        )

    return F.transform(items, mark)


def _tagged_items(doc: Column, statements: tuple[str, ...]) -> Column:
    """Deduplicated items of the chosen statements, each tagged with its statement."""
    parts = []
    for s in statements:
        tagged = F.transform(F.array_distinct(_items_of(doc, s)), _tag(s))
        parts.append(F.coalesce(tagged, F.array()))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def flatten_statements(entries: DataFrame, statements: tuple[str, ...] = J.STATEMENTS,
                       extra: tuple[str, ...] = (), first_of: tuple[str, ...] = (),
                       count_filings: bool = False) -> DataFrame:
    """One row per distinct line item of each readable filing's statements.

    ``extra`` adds per-filing columns after the item columns: ``year`` and
    ``quarter`` of the folder, the header's typed ``end_date``, or its ``form``
    and ``filed`` time as written.

    ``first_of`` names item columns, and adds ``first`` and ``last``: true on
    the first and the last of a filing's items that are equal in them.  Counting
    rows with ``first`` counts filings without a shuffle by filing.
    ``count_filings`` adds one row per filing in which all item columns are null.
    """
    docs = readable_filings(entries, statements=statements)
    doc = F.col("doc")
    extras = {
        "year": F.col("year"),
        "quarter": F.col("quarter"),
        "end_date": report_date(J.scalar_text(doc, "endDate")),
        "form": J.header_text("form"),
        "filed": J.header_text("filedDate"),
    }
    items = _tagged_items(doc, statements)
    if count_filings:
        nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in LINE_ITEM_COLUMNS[2:]])
        items = F.concat(items, F.array(nothing))
    columns = ["location", J.string_field(doc, "symbol").alias("symbol"), *[extras[e].alias(e) for e in extra]]
    marks: list[str] = []
    if first_of:
        order = sorted(LINE_ITEM_COLUMNS[2:], key=lambda c: c not in first_of)
        by_key = F.sort_array(F.transform(items, lambda e: F.struct(*[e.getField(c).alias(c) for c in order])))
        docs = docs.select(*columns, by_key.alias("items"))
        columns, items, marks = ["location", "symbol", *extra], _marked(F.col("items"), first_of), ["first", "last"]
    # Columns that are selected beside a generator are computed for each item, so they come before it.
    # A plain explode would also add a filter on the items' number, which parses each document
    # several times before it is parsed for good.
    rows = docs.select(*columns, items.alias("items")).select("location", "symbol", *extra, F.explode_outer("items").alias("item"))
    return rows.where("item is not null").select(
        "location", "symbol", *[F.col("item").getField(c).alias(c) for c in LINE_ITEM_COLUMNS[2:] + marks], *extra
    )


def statement_rows(entries: DataFrame, statement: str) -> DataFrame:
    """Distinct line items of one statement, without the statement column."""
    return flatten_statements(entries, (statement,)).drop("statement")


def balance_sheet(entries: DataFrame) -> DataFrame:
    return statement_rows(entries, "bs")


def cash_flow(entries: DataFrame) -> DataFrame:
    return statement_rows(entries, "cf")


def income_statement(entries: DataFrame) -> DataFrame:
    return statement_rows(entries, "ic")


def numeric_line_values(entries: DataFrame, extra: tuple[str, ...] = (), first_of: tuple[str, ...] = ()) -> DataFrame:
    """Line items with ``amount``: the decimal value of number text, else null."""
    items = flatten_statements(entries, extra=extra, first_of=first_of)
    marks = ["first", "last"] if first_of else []
    return items.select(*LINE_ITEM_COLUMNS, to_amount("value").alias("amount"), *marks, *extra)


def distinct_line_items(entries: DataFrame) -> DataFrame:
    """Per filing and non-empty statement: items before and after the per-filing distinct."""
    docs = readable_filings(entries)
    doc = F.col("doc")
    per_statement = F.array(*[
        F.struct(
            F.lit(s).alias("statement"),
            F.size(J.statement_elements(doc, s)).alias("items"),
            F.size(F.array_distinct(_items_of(doc, s))).alias("distinct_items"),
        )
        for s in J.STATEMENTS
    ])
    rows = docs.select("location", F.inline(per_statement))
    return rows.where(F.col("items") > 0).select(
        "location", "statement",
        F.col("items").cast("bigint").alias("items"),
        F.col("distinct_items").cast("bigint").alias("distinct_items"),
    )


def filing_symbols(entries: DataFrame) -> DataFrame:
    """``location, symbol`` of every readable filing; symbol only when a JSON string."""
    docs = readable_filings(entries, header_only=True)
    return docs.select("location", J.string_field(F.col("doc"), "symbol").alias("symbol"))


def filing_headers(entries: DataFrame) -> DataFrame:
    """Typed header of every readable filing: symbol, report year and period dates."""
    docs = readable_filings(entries, header_only=True)
    doc = F.col("doc")
    return docs.select(
        "location",
        J.string_field(doc, "symbol").alias("symbol"),
        report_year(J.scalar_text(doc, "year")).alias("report_year"),
        report_date(J.scalar_text(doc, "startDate")).alias("start_date"),
        report_date(J.scalar_text(doc, "endDate")).alias("end_date"),
    )


def parse_report_dates(entries: DataFrame) -> DataFrame:
    """Raw and parsed ``startDate``/``endDate`` of every readable filing."""
    docs = readable_filings(entries, header_only=True)
    doc = F.col("doc")
    return docs.select(
        "location",
        J.scalar_text(doc, "startDate").alias("start_raw"),
        J.scalar_text(doc, "endDate").alias("end_raw"),
    ).select("location", "start_raw", "end_raw",
             report_date("start_raw").alias("start_date"), report_date("end_raw").alias("end_date"))


def cast_report_year(entries: DataFrame) -> DataFrame:
    """Raw and integer header year of every readable filing."""
    docs = readable_filings(entries, header_only=True)
    return docs.select("location", J.scalar_text(F.col("doc"), "year").alias("year_raw")).select(
        "location", "year_raw", report_year("year_raw").alias("report_year")
    )


def statement_presence(entries: DataFrame) -> DataFrame:
    """State of each statement per readable filing and the count of null elements.

    States: ``missing`` (no such key, or no ``data`` object), ``null``,
    ``not_array``, ``empty`` or ``filled``.  Key presence needs the raw
    ``data`` object, read a second time as a map of text.
    """
    docs = readable_filings(entries)
    doc = F.col("doc")
    raw = J.raw_data("content")

    def state(s: str) -> Column:
        v = raw.getItem(s)
        n = F.size(J.statement_array("content", s))
        return (
            F.when(raw.isNull() | ~F.map_contains_key(raw, F.lit(s)), "missing")
            .when(v.isNull(), "null")
            .when(n.isNull(), "not_array")
            .when(n == 0, "empty")
            .otherwise("filled")
        )

    nulls = [
        F.coalesce(F.size(F.filter(J.statement_elements(doc, s), lambda e: e.isNull())), F.lit(0))
        for s in J.STATEMENTS
    ]
    return docs.select(
        "location",
        *[state(s).alias(f"{s}_state") for s in J.STATEMENTS],
        (nulls[0] + nulls[1] + nulls[2]).cast("bigint").alias("null_elements"),
    )


def concept_pivot(entries: DataFrame, concepts: dict[str, str] = PIVOT_CONCEPTS) -> DataFrame:
    """One row per readable filing with the greatest amount of each chosen concept.

    The filing's items are all in its row, so each pivot column is an array
    reduction inside the row rather than a shuffle and a pivot.
    """
    docs = readable_filings(entries)
    doc = F.col("doc")
    items = F.concat(*[F.coalesce(_items_of(doc, s), F.array()) for s in J.STATEMENTS])
    cols = []
    for out, concept in concepts.items():
        amounts = F.transform(
            F.filter(items, _has_concept(concept)),
            lambda e: to_amount(e.getField("value")),
        )
        cols.append(F.array_max(F.filter(amounts, lambda a: a.isNotNull())).alias(out))
    return docs.select("location", J.string_field(doc, "symbol").alias("symbol"), *cols)
