"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a data directory.
"""
