"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both columns are nullable
and may contain duplicates. Nothing else in the library depends on this package.
"""
