"""Reading and writing: the archive listing, parsed filings, catalog stores, CSV exports, JDBC tables."""
