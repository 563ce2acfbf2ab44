"""Operators that turn a corpus of documents into training data for a language model.

Nothing else in the library imports this subpackage. Its README lists the operators.
"""
