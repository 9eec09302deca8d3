"""Operators for preparing training corpora: search, scoring, sharding, deduplication, mixing.

Every operator takes and returns DataFrames. ``jobs`` applies each of them to
the tables of a data folder. Nothing else in the library imports this package.
"""
