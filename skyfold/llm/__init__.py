"""Operators for preparing text corpora for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and works on whole
texts. ``queries`` holds ready-made runs over a folder of tables.
"""
