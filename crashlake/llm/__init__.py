"""Operators that turn a raw text corpus into training data for language models.

Each operator selects only the columns it needs and returns a new DataFrame, so extra input columns are ignored
regardless of their names. Empty input yields an empty result with the usual schema.
"""
