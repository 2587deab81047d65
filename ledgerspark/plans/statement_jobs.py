"""Statement jobs: scanning filings, flattening statements, typing headers and
analysing line items.  Each takes a session and the folder holding
``archive_entries``; the ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import filing_json as J
from ..functions.values import report_date, report_year
from ..operators import line_items as L
from ..operators import statements as ST
from ..operators.document_shape import document_shape as shape_of_documents
from ..sources.filings import readable_filings, scan_filings
from .partitioning import scratch_path
from .reference_sql import ITEMS_CTE, PARSED_CTE
from .tables import archive_entries

DEFAULT_TICKER = "QVXA"
DEFAULT_CONCEPT = "acct_RevenueTotal"


def scan_filings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_filings(archive_entries(spark, tables_dir))


def flatten_statements(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flatten all statements, write the line-item table and read it back."""
    out = out or scratch_path(spark, "line-items")
    ST.flatten_statements(archive_entries(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FLATTEN_STATEMENTS_SQL = "WITH " + ITEMS_CTE + """
SELECT location, symbol, statement, concept, label, unit, value FROM items"""


def balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.balance_sheet(archive_entries(spark, tables_dir))


BALANCE_SHEET_SQL = "WITH " + ITEMS_CTE + """
SELECT location, symbol, concept, label, unit, value FROM items WHERE statement = 'bs'"""


def cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.cash_flow(archive_entries(spark, tables_dir))


CASH_FLOW_SQL = BALANCE_SHEET_SQL.replace("'bs'", "'cf'")


def income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.income_statement(archive_entries(spark, tables_dir))


INCOME_STATEMENT_SQL = BALANCE_SHEET_SQL.replace("'bs'", "'ic'")


def numeric_line_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.numeric_line_values(archive_entries(spark, tables_dir))


NUMERIC_LINE_VALUES_SQL = "WITH " + ITEMS_CTE + """
SELECT location, symbol, statement, concept, label, unit, value, amount FROM numeric_items"""


def distinct_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.distinct_line_items(archive_entries(spark, tables_dir))


DISTINCT_LINE_ITEMS_SQL = "WITH " + ITEMS_CTE + """,
sizes AS (
  SELECT location, statement, CAST(json_array_length(arr) AS BIGINT) AS items
  FROM statement_arrays WHERE json_type(arr) = 'ARRAY' AND json_array_length(arr) > 0
)
SELECT s.location, s.statement, s.items, CAST(count(i.location) AS BIGINT) AS distinct_items
FROM sizes s LEFT JOIN items i ON i.location = s.location AND i.statement = s.statement
GROUP BY s.location, s.statement, s.items"""


def filing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.filing_symbols(archive_entries(spark, tables_dir))


FILING_SYMBOLS_SQL = "WITH " + PARSED_CTE + """
SELECT location, symbol FROM readable_docs"""


def filing_headers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Type every readable filing's header, write the header table and read it back."""
    out = out or scratch_path(spark, "headers")
    ST.filing_headers(archive_entries(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DATE_SQL = r"""CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END"""
_YEAR = r"""CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}) AS INTEGER) END"""


def header_text_sql(field: str) -> str:
    return (
        f"CASE WHEN json_type(content, '$.{field}') IN ('OBJECT', 'ARRAY') THEN NULL "
        f"ELSE json_extract_string(content, '$.{field}') END"
    )


FILING_HEADERS_SQL = "WITH " + PARSED_CTE + f""",
h AS (SELECT location, symbol, {header_text_sql('year')} AS y, {header_text_sql('startDate')} AS s,
             {header_text_sql('endDate')} AS e FROM readable_docs)
SELECT location, symbol, {_YEAR.format(c='y')} AS report_year,
       {DATE_SQL.format(c='s')} AS start_date, {DATE_SQL.format(c='e')} AS end_date
FROM h"""


def parse_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.parse_report_dates(archive_entries(spark, tables_dir))


PARSE_REPORT_DATES_SQL = "WITH " + PARSED_CTE + f""",
h AS (SELECT location, {header_text_sql('startDate')} AS s, {header_text_sql('endDate')} AS e FROM readable_docs)
SELECT location, s AS start_raw, e AS end_raw, {DATE_SQL.format(c='s')} AS start_date, {DATE_SQL.format(c='e')} AS end_date
FROM h"""


def cast_report_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.cast_report_year(archive_entries(spark, tables_dir))


CAST_REPORT_YEAR_SQL = "WITH " + PARSED_CTE + f""",
h AS (SELECT location, {header_text_sql('year')} AS y FROM readable_docs)
SELECT location, y AS year_raw, {_YEAR.format(c='y')} AS report_year FROM h"""


def statement_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.statement_presence(archive_entries(spark, tables_dir))


def _state(s: str) -> str:
    return f"""CASE WHEN json_type(content, '$.data') IS DISTINCT FROM 'OBJECT'
                   OR NOT list_contains(json_keys(content, '$.data'), '{s}') THEN 'missing'
              WHEN json_type(content, '$.data.{s}') = 'NULL' THEN 'null'
              WHEN json_type(content, '$.data.{s}') <> 'ARRAY' THEN 'not_array'
              WHEN json_array_length(content, '$.data.{s}') = 0 THEN 'empty' ELSE 'filled' END"""


def _nulls(s: str) -> str:
    return f"""coalesce(CASE WHEN json_type(content, '$.data.{s}') = 'ARRAY' THEN
      len(list_filter(from_json(json_extract(content, '$.data.{s}'), '["json"]'), lambda x: x IS NULL OR json_type(x) = 'NULL')) END, 0)"""


STATEMENT_PRESENCE_SQL = "WITH " + PARSED_CTE + f"""
SELECT location, {_state('bs')} AS bs_state, {_state('cf')} AS cf_state, {_state('ic')} AS ic_state,
       CAST({_nulls('bs')} + {_nulls('cf')} + {_nulls('ic')} AS BIGINT) AS null_elements
FROM readable_docs"""


def concept_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.concept_pivot(archive_entries(spark, tables_dir))


CONCEPT_PIVOT_SQL = "WITH " + ITEMS_CTE + """
SELECT d.location, d.symbol,
       max(amount) FILTER (WHERE concept = 'acct_AssetsTotal') AS assets_total,
       max(amount) FILTER (WHERE concept = 'acct_LiabilitiesTotal') AS liabilities_total,
       max(amount) FILTER (WHERE concept = 'acct_EquityTotal') AS equity_total,
       max(amount) FILTER (WHERE concept = 'acct_RevenueTotal') AS revenue_total,
       max(amount) FILTER (WHERE concept = 'acct_NetIncome') AS net_income
FROM readable_docs d LEFT JOIN numeric_items n USING (location)
GROUP BY d.location, d.symbol"""


# --- line-item analytics -----------------------------------------------------

def _items(spark: SparkSession, tables_dir: str, *first_of: str) -> DataFrame:
    return ST.flatten_statements(archive_entries(spark, tables_dir), first_of=first_of)


def _numeric(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
             first_of: tuple[str, ...] = ()) -> DataFrame:
    return ST.numeric_line_values(archive_entries(spark, tables_dir), extra, first_of)


def concept_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.concept_frequency(_items(spark, tables_dir, "statement", "concept"))


CONCEPT_FREQUENCY_SQL = "WITH " + ITEMS_CTE + """
SELECT statement, concept, CAST(count(DISTINCT location) AS BIGINT) AS filings,
       CAST(count(DISTINCT symbol) AS BIGINT) AS tickers, CAST(count(*) AS BIGINT) AS items
FROM items WHERE concept IS NOT NULL GROUP BY statement, concept"""


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_variants(_items(spark, tables_dir, "concept", "label"))


LABEL_VARIANTS_SQL = "WITH " + ITEMS_CTE + """,
l AS (SELECT concept, label, count(*) AS items, count(DISTINCT location) AS filings
      FROM items WHERE concept IS NOT NULL GROUP BY concept, label)
SELECT concept, label, CAST(items AS BIGINT) AS items, CAST(filings AS BIGINT) AS filings,
       CAST(items AS DOUBLE) / sum(items) OVER (PARTITION BY concept) AS share
FROM l"""


def unit_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unit_inventory(_items(spark, tables_dir))


UNIT_INVENTORY_SQL = "WITH " + ITEMS_CTE + """
SELECT concept, coalesce(list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)), []) AS units,
       CAST(count(*) AS BIGINT) AS items, CAST(count(*) FILTER (WHERE unit IS NULL) AS BIGINT) AS null_units
FROM items WHERE concept IS NOT NULL GROUP BY concept"""


def conflicting_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.conflicting_values(_numeric(spark, tables_dir, first_of=("statement", "concept")))


CONFLICTING_VALUES_SQL = "WITH " + ITEMS_CTE + """
SELECT location, statement, concept, CAST(count(DISTINCT amount) AS BIGINT) AS amounts,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM numeric_items WHERE concept IS NOT NULL AND amount IS NOT NULL
GROUP BY location, statement, concept HAVING count(DISTINCT amount) >= 2"""


def non_numeric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.non_numeric_values(_numeric(spark, tables_dir, first_of=("concept", "value")))


NON_NUMERIC_VALUES_SQL = "WITH " + ITEMS_CTE + """
SELECT concept, value, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT location) AS BIGINT) AS filings
FROM numeric_items WHERE amount IS NULL GROUP BY concept, value"""


def filer_specific_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.filer_specific_concepts(_items(spark, tables_dir, "concept"))


FILER_SPECIFIC_CONCEPTS_SQL = "WITH " + ITEMS_CTE + """
SELECT concept, min(symbol) AS symbol, CAST(count(DISTINCT location) AS BIGINT) AS filings,
       list_sort(list(DISTINCT statement)) AS statements
FROM items WHERE concept IS NOT NULL AND symbol IS NOT NULL
GROUP BY concept HAVING count(DISTINCT symbol) = 1"""


def approx_concept_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_concept_value_quantiles(_numeric(spark, tables_dir))


def concept_time_series(spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TICKER,
                        concept: str = DEFAULT_CONCEPT) -> DataFrame:
    return L.concept_time_series(_numeric(spark, tables_dir, ("year", "quarter")), ticker, concept)


CONCEPT_TIME_SERIES_SQL = "WITH " + ITEMS_CTE + """
SELECT c.year, c.quarter, n.location, n.statement, n.amount
FROM numeric_items n JOIN catalog c USING (location)
WHERE n.symbol = 'QVXA' AND n.concept = 'acct_RevenueTotal'
ORDER BY c.year, c.quarter, n.location, n.statement"""


def quarter_over_quarter_change(spark: SparkSession, tables_dir: str, concept: str = DEFAULT_CONCEPT) -> DataFrame:
    return L.quarter_over_quarter_change(_numeric(spark, tables_dir, ("year", "quarter")), concept)


QUARTER_OVER_QUARTER_CHANGE_SQL = "WITH " + ITEMS_CTE + """,
p AS (
  SELECT c.ticker AS symbol, c.year, c.quarter, max(n.amount) AS amount
  FROM numeric_items n JOIN catalog c USING (location)
  WHERE n.concept = 'acct_RevenueTotal' AND n.amount IS NOT NULL AND c.ticker IS NOT NULL
  GROUP BY ALL
)
SELECT symbol, year, quarter, amount,
       lag(year) OVER w AS prev_year, lag(quarter) OVER w AS prev_quarter, lag(amount) OVER w AS prev_amount,
       CAST(amount - lag(amount) OVER w AS DECIMAL(38,6)) AS change
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY year, quarter)"""


def restated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.restated_values(_numeric(spark, tables_dir, ("end_date",)))


RESTATED_VALUES_SQL = "WITH " + ITEMS_CTE + f""",
h AS (SELECT location, {DATE_SQL.format(c=header_text_sql('endDate'))} AS end_date FROM readable_docs)
SELECT n.symbol, h.end_date, n.statement, n.concept, CAST(count(DISTINCT n.location) AS BIGINT) AS filings,
       min(n.amount) AS min_amount, max(n.amount) AS max_amount
FROM numeric_items n JOIN h USING (location)
WHERE n.symbol IS NOT NULL AND h.end_date IS NOT NULL AND n.amount IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT n.location) >= 2 AND count(DISTINCT n.amount) >= 2"""


def period_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = readable_filings(archive_entries(spark, tables_dir), header_only=True)
    doc = F.col("doc")
    headers = docs.select(
        "location",
        J.string_field(doc, "symbol").alias("ticker"),
        "year",
        "quarter",
        report_year(J.scalar_text(doc, "year")).alias("report_year"),
        report_date(J.scalar_text(doc, "endDate")).alias("end_date"),
    )
    return L.period_mismatch(headers)


PERIOD_MISMATCH_SQL = "WITH " + PARSED_CTE + f""",
h AS (SELECT location, symbol AS ticker, year, quarter,
             {_YEAR.format(c=header_text_sql('year'))} AS report_year,
             {DATE_SQL.format(c=header_text_sql('endDate'))} AS end_date FROM readable_docs)
SELECT location, ticker, year, quarter, report_year, end_date,
       CAST((year * 4 + quarter) - (year(end_date) * 4 + quarter(end_date)) AS INTEGER) AS lag_quarters,
       report_year <> year AS year_differs
FROM h"""


def value_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.value_anomaly_scores(_numeric(spark, tables_dir, ("year", "quarter")))


# --- validation and models ----------------------------------------------------

def validate_filings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Check every file, write the clean and quarantine tables into the new folder ``out``, and return the report."""
    from ..operators.validation import read_report, validate_files, write_validation

    out = out or scratch_path(spark, "validated-filings")
    write_validation(validate_files(archive_entries(spark, tables_dir)), out)
    return read_report(spark, out)


VALIDATE_FILINGS_SQL = r"""WITH f AS (
  SELECT path AS location, content, length, split_part(path, '/', 2) AS name,
         CASE WHEN regexp_matches(split_part(path, '/', 1), '^[0-9]{4}[\s\S]QTR[1-4]$')
              THEN CAST(left(path, 4) AS INTEGER) END AS year,
         CASE WHEN regexp_matches(split_part(path, '/', 1), '^[0-9]{4}[\s\S]QTR[1-4]$')
              THEN CAST(substr(split_part(path, '/', 1), 9, 1) AS INTEGER) END AS quarter
  FROM archive_entries WHERE NOT is_dir AND len(string_split(path, '/')) = 2
),
g AS (
  SELECT *, CASE WHEN coalesce(json_valid(content), false) THEN json_type(content) = 'OBJECT' ELSE false END AS readable
  FROM f
),
r AS (
  SELECT location, year, quarter, readable, content,
         CASE WHEN year IS NULL THEN 'bad_folder'
              WHEN regexp_matches(name, '^[._]') THEN 'hidden'
              WHEN length = 0 THEN 'empty'
              WHEN NOT readable THEN 'not_json'
              WHEN json_type(content, '$.symbol') IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
              WHEN json_type(content, '$.data') = 'OBJECT' AND (
                   json_type(content, '$.data.bs') NOT IN ('ARRAY', 'NULL')
                OR json_type(content, '$.data.cf') NOT IN ('ARRAY', 'NULL')
                OR json_type(content, '$.data.ic') NOT IN ('ARRAY', 'NULL')) THEN 'bad_statement'
              ELSE 'ok' END AS reason
  FROM g
)
SELECT location, year, quarter, reason,
       CASE WHEN reason IN ('ok', 'no_symbol', 'bad_statement') THEN
         """ + _YEAR.format(c=header_text_sql("year")) + r""" IS NULL END AS bad_year,
       CASE WHEN reason IN ('ok', 'no_symbol', 'bad_statement') THEN
         (""" + DATE_SQL.format(c=header_text_sql("startDate")) + " IS NULL OR " + DATE_SQL.format(c=header_text_sql("endDate")) + r""" IS NULL) END AS bad_dates
FROM r"""


def statement_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on line items of folders up to 2021, store the model, predict 2022 on."""
    from ..operators.learning import statement_classifier as classify

    model_path = model_path or scratch_path(spark, "statement-model")
    items = ST.flatten_statements(archive_entries(spark, tables_dir), extra=("year",))
    return classify(items, 2021, model_path)


def company_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    from ..operators.learning import company_profile_clusters as clusters

    return clusters(_numeric(spark, tables_dir), k)


def _present_not_array(s: str) -> str:
    return f"coalesce(json_type(content, '$.data.{s}') NOT IN ('ARRAY', 'NULL'), false)"


# Shape of every scanned filing file: header text, statement sizes and the
# raw text of unreadable or malformed files.
SCAN_FILINGS_SHAPE_SQL = "WITH " + PARSED_CTE + f"""
SELECT location,
       CASE WHEN readable THEN {header_text_sql('symbol')} END AS symbol,
       CASE WHEN readable THEN {header_text_sql('year')} END AS year,
       CASE WHEN readable THEN {header_text_sql('startDate')} END AS startDate,
       CASE WHEN readable THEN {header_text_sql('endDate')} END AS endDate,
       CASE WHEN readable AND json_type(content, '$.data.bs') = 'ARRAY' THEN json_array_length(content, '$.data.bs') END AS bs_items,
       CASE WHEN readable AND json_type(content, '$.data.cf') = 'ARRAY' THEN json_array_length(content, '$.data.cf') END AS cf_items,
       CASE WHEN readable AND json_type(content, '$.data.ic') = 'ARRAY' THEN json_array_length(content, '$.data.ic') END AS ic_items,
       CASE WHEN NOT readable THEN content
            WHEN json_type(content, '$.data') = 'OBJECT'
             AND ({_present_not_array('bs')} OR {_present_not_array('cf')} OR {_present_not_array('ic')}) THEN content
       END AS corrupt_record
FROM parsed"""


def scan_filings_shape(scanned: DataFrame) -> DataFrame:
    """Header text, statement sizes and corrupt record of scanned filings."""
    def items(s: str):
        return F.when(F.col(s).isNotNull(), F.size(s)).cast("bigint").alias(f"{s}_items")

    return scanned.select("location", "symbol", "year", "startDate", "endDate",
                          items("bs"), items("cf"), items("ic"), "corrupt_record")


def amendment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every amended filing with the filing it amends."""
    from ..operators.amendments import amendment_changes as compare

    docs = readable_filings(archive_entries(spark, tables_dir), header_only=True)
    doc = F.col("doc")
    headers = docs.select(
        "location",
        "modified",
        J.string_field(doc, "symbol").alias("symbol"),
        report_date(J.scalar_text(doc, "endDate")).alias("end_date"),
        F.from_json("content", "form string", J.JSON_OPTIONS).getField("form").alias("form"),
    )
    return compare(headers, _numeric(spark, tables_dir))


AMENDMENT_CHANGES_SQL = "WITH " + ITEMS_CTE + f""",
h AS (
  SELECT d.location, d.symbol, f.modified, {DATE_SQL.format(c=header_text_sql('endDate'))} AS end_date,
         coalesce(ends_with(trim(json_extract_string(d.content, '$.form')), '/A'), false) AS amendment
  FROM readable_docs d JOIN (SELECT location, modified FROM filing_files) f USING (location)
),
k AS (SELECT * FROM h WHERE symbol IS NOT NULL AND end_date IS NOT NULL),
o AS (SELECT symbol, end_date, arg_max(location, (modified, location)) AS original FROM k WHERE NOT amendment GROUP BY ALL),
p AS (SELECT k.location AS amended, o.original, k.symbol, k.end_date FROM k JOIN o USING (symbol, end_date) WHERE k.amendment),
c AS (SELECT location, statement, concept, max(amount) AS amount FROM numeric_items WHERE concept IS NOT NULL GROUP BY ALL),
a AS (SELECT p.amended, c.statement, c.concept, c.amount FROM p JOIN c ON c.location = p.amended),
b AS (SELECT p.amended, c.statement, c.concept, c.amount FROM p JOIN c ON c.location = p.original),
j AS (
  SELECT coalesce(a.amended, b.amended) AS amended, a.amount AS new_amount, b.amount AS old_amount
  FROM a FULL OUTER JOIN b ON a.amended = b.amended AND a.statement = b.statement AND a.concept = b.concept
),
s AS (
  SELECT amended,
         count(*) FILTER (WHERE new_amount IS NOT NULL OR old_amount IS NOT NULL) AS concepts,
         count(*) FILTER (WHERE new_amount IS NOT NULL AND old_amount IS NOT NULL AND new_amount <> old_amount) AS changed,
         count(*) FILTER (WHERE old_amount IS NULL AND new_amount IS NOT NULL) AS added,
         count(*) FILTER (WHERE new_amount IS NULL AND old_amount IS NOT NULL) AS removed
  FROM j GROUP BY amended
)
SELECT p.amended AS location, p.original AS original_location, p.symbol, p.end_date,
       CAST(coalesce(s.concepts, 0) AS BIGINT) AS concepts, CAST(coalesce(s.changed, 0) AS BIGINT) AS changed,
       CAST(coalesce(s.added, 0) AS BIGINT) AS added, CAST(coalesce(s.removed, 0) AS BIGINT) AS removed
FROM p LEFT JOIN s ON s.amended = p.amended"""


def document_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type that occurs in each period's filings, to notice changes of format."""
    return shape_of_documents(archive_entries(spark, tables_dir))


def concept_coverage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each period's readable filings reporting each concept."""
    return L.concept_coverage_by_period(ST.flatten_statements(
        archive_entries(spark, tables_dir), extra=("year", "quarter"), first_of=("statement", "concept"), count_filings=True
    ))


CONCEPT_COVERAGE_BY_PERIOD_SQL = "WITH " + ITEMS_CTE + """,
f AS (SELECT DISTINCT c.year, c.quarter, i.statement, i.concept, i.location
      FROM items i JOIN catalog c USING (location) WHERE i.concept IS NOT NULL),
r AS (SELECT year, quarter, statement, concept, count(*) AS filings FROM f GROUP BY ALL),
t AS (SELECT year, quarter, count(*) AS period_filings FROM readable_docs GROUP BY ALL)
SELECT r.year, r.quarter, r.statement, r.concept, CAST(r.filings AS BIGINT) AS filings,
       CAST(t.period_filings AS BIGINT) AS period_filings, CAST(r.filings AS DOUBLE) / t.period_filings AS coverage
FROM r JOIN t USING (year, quarter)"""
