"""Reference SQL (DuckDB dialect) shared by the job modules' test queries.

Each job module states, beside its job, a SQL query over the raw tables that
says what the job returns.  Tests register the Parquet tables as DuckDB views
under their names and compare the job with the query.  The common table
expressions below define the shared building blocks once:

* ``filing_files`` - non-empty, non-hidden files directly inside a period folder;
* ``parsed``       - filing files with ``readable`` (exactly one JSON object);
* ``catalog``      - one row per filing file with ordinal, ticker and period;
* ``items``        - deduplicated line items of readable filings;
* ``numeric_items``- items with their decimal amount.
"""

FILING_FILES_CTE = r"""
filing_files AS (
  SELECT path AS location, content, length, modified,
         split_part(path, '/', 1) AS folder,
         CAST(regexp_extract(path, '^([0-9]{4})[^/]QTR([1-4])/', 1) AS INTEGER) AS year,
         CAST(regexp_extract(path, '^([0-9]{4})[^/]QTR([1-4])/', 2) AS INTEGER) AS quarter
  FROM archive_entries
  WHERE NOT is_dir AND length > 0
    AND regexp_matches(path, '^[0-9]{4}[^/]QTR[1-4]/[^/]+$')
    AND NOT regexp_matches(path, '^[^/]*/[._]')
)"""

PARSED_CTE = FILING_FILES_CTE + r""",
parsed AS (
  SELECT f.*,
         CASE WHEN coalesce(json_valid(content), false) THEN json_type(content) = 'OBJECT' ELSE false END AS readable
  FROM filing_files f
),
readable_docs AS (
  SELECT location, year, quarter, content,
         CASE WHEN json_type(content, '$.symbol') = 'VARCHAR' THEN json_extract_string(content, '$.symbol') END AS symbol
  FROM parsed WHERE readable
)"""

CATALOG_CTE = PARSED_CTE + r""",
catalog AS (
  SELECT CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY location) - 1 AS BIGINT) AS json_id,
         CASE WHEN readable THEN
           CASE WHEN json_type(content, '$.symbol') = 'VARCHAR' THEN json_extract_string(content, '$.symbol') END
         END AS ticker,
         year, quarter, location
  FROM parsed
)"""


def _scalar(expr: str, path: str) -> str:
    """Text of a JSON scalar at ``path``; null for objects and arrays."""
    return (
        f"CASE WHEN json_type({expr}, '{path}') IN ('OBJECT', 'ARRAY') THEN NULL "
        f"ELSE json_extract_string({expr}, '{path}') END"
    )


ITEMS_CTE = CATALOG_CTE + rf""",
quoted_docs AS (
  -- item numbers and booleans quoted, so their text is kept exactly as written
  SELECT location, symbol,
         regexp_replace(content, '"(concept|label|unit|value)"(\s*:\s*)(-?[0-9][0-9.eE+\-]*|true|false)',
                        '"\1"\2"\3"', 'g') AS content
  FROM readable_docs
),
statement_arrays AS (
  SELECT d.location, d.symbol, s.statement, json_extract(d.content, '$.data.' || s.statement) AS arr
  FROM quoted_docs d, (VALUES ('bs'), ('cf'), ('ic')) s(statement)
),
elements AS (
  SELECT location, symbol, statement, unnest(from_json(arr, '["json"]')) AS e
  FROM statement_arrays WHERE json_type(arr) = 'ARRAY'
),
items AS (
  SELECT DISTINCT location, symbol, statement,
         {_scalar('e', '$.concept')} AS concept,
         {_scalar('e', '$.label')} AS label,
         {_scalar('e', '$.unit')} AS unit,
         {_scalar('e', '$.value')} AS value
  FROM elements
),
numeric_items AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN coalesce(TRY_CAST(trim(value) AS DECIMAL(38,6)),
                            TRY_CAST(TRY_CAST(trim(value) AS DOUBLE) AS DECIMAL(38,6))) END AS amount
  FROM items
)"""
