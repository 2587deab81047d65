"""DataFrame operators over the archive catalog, statements and line items."""
