"""Operators for preparing text corpora to train language models on.

Each module holds one operator and the query that applies it to a folder of
tables.  Nothing else in the library imports this subpackage.
"""
