"""Spark jobs over an archive of quarterly company filings.

The archive is a listing of period folders holding one JSON filing per file.
The jobs catalog every filing by ticker, period and ordinal, flatten the
balance sheet, cash flow and income statement into deduplicated line items,
look up a company's filing history, store catalogs as Parquet, CSV or a
relational table, and analyse the line items, all as DataFrame jobs over the
whole archive at once.
"""

__version__ = "0.1.0"
