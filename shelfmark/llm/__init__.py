"""Operators that turn a crawl into training data for language models.

Each takes DataFrames and the names of the columns it needs, and ignores all other columns.
Nothing else in the library depends on this package.
"""
