"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface on DataFrames; ``queries`` applies
them with production parameters to the tables of a corpus folder.
"""
