"""Column expressions: period folders, filing JSON readability and parsing, typed values."""
