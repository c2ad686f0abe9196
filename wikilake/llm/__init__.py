"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and the job that applies
it to the tables of a data folder. Nothing outside this package imports it.
"""
