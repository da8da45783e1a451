"""Corpus preparation for language-model training: tokenisation, scoring, cleaning and deduplication.

Every operator takes and returns DataFrames with a ``doc_id`` and a ``text`` column; other columns are ignored
unless an operator says that it keeps them.  A null text counts as an empty one.
"""
