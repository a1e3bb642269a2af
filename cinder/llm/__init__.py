"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames, and a
query that applies it to a folder of Parquet tables.
"""
