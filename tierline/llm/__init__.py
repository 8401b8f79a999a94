"""Operators that prepare web pages and documents as training data for language models.

Every operator takes and returns DataFrames. Row-wise scoring and encoding operators append
their output columns, replacing input columns with the same names. They never shuffle, ignore
unrelated columns, and produce identical results for duplicate rows.
"""
