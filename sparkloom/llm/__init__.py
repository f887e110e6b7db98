"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames. Documents
are rows of ``doc_id`` and ``text`` (column names are arguments); ``queries`` binds the
operators to a folder of tables with production parameters.
"""
