"""Operators that turn raw pages and documents into training data for language models.

The rest of the library does not depend on this package.
"""
