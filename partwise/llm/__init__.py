"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and one job that applies it to a folder of corpus tables.
"""
