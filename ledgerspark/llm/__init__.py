"""Preparing documents as training data for language models.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
any further columns); ``jobs`` holds the jobs of ``(spark, tables_dir)``.
"""
