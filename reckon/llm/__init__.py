"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``) and a query function taking ``(spark, source_dir)`` that
applies it to the whole ``documents`` table. Nothing outside this package uses it.
"""
