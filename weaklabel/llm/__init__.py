"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame function and the query that applies
it to the corpus tables.  Nothing outside this package imports it.
"""
