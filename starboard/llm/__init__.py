"""Operators that turn a document corpus into training data for language models.

Nothing else in the library depends on this package.
"""
