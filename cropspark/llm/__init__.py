"""Operators that prepare text corpora for training language models.

Each module is one operator on a table of documents (or vectors) with a function
on DataFrames, and a ``run_*`` job that applies it to the tables of a folder.
"""
