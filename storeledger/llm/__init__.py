"""Operators that prepare text collections for training language models.

Each module holds one operator: a function over DataFrames with its own parameters, and a thin query that reads
the stored tables, applies the operator to all rows and derives compact result columns.
"""
