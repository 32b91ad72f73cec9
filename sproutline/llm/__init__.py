"""Preparation of text corpora for language-model training.

One module per operator; each takes DataFrames and paths. ``jobs`` binds them
to a folder of tables as ``(spark, root) -> DataFrame``. A corpus is a table
``documents (doc_id, text, lang, source, n_chars)``; extra columns are ignored.
"""
