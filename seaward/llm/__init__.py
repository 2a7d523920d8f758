"""Preparation of training text: clean-up, de-duplication, scoring and mixing of documents.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and a
job ``(spark, tables_dir) -> DataFrame`` that applies it to the whole ``documents`` table.
A documents table has at least ``doc_id`` and ``text``; other columns are optional unless
an operator names them.
"""
