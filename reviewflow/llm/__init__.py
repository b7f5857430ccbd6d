"""Operators that turn a raw text corpus into training data for a language model.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. ``queries``
applies each operator to the tables in a data directory.
"""
