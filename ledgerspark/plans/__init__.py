"""Jobs of (spark, tables folder), their reference SQL and partitioning helpers."""
