"""Operators that prepare large text corpora for training language models.

Every module holds one operator that takes and returns DataFrames; ``jobs`` applies each of them
to a folder of tables. Nothing else in the library imports this subpackage.
"""
