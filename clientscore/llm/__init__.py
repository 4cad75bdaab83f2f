"""Preparing text corpora for language-model training.

One module per operator; each has functions on DataFrames and a query over a folder of tables.
Operators read only the columns they name, so further columns of an input never clash with theirs.
"""
