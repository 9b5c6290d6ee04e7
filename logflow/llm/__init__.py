"""Operators for preparing text corpora: cleaning, scoring, languages,
de-duplication, mixing, comparing sources, sharding, infilling, subword encoding
and exact vector search.

Every operator takes a DataFrame with an id and a text (or vector) column and
returns a DataFrame keyed by that id, so other columns of the input can have
any name.  ``jobs`` holds the jobs that run them over the stored tables.
"""
