"""Operators that turn a raw text corpus into training data for language models.

They take document DataFrames with an integer ``doc_id`` and a ``text`` column, and read additional
columns only where documented. Other columns may have any name. Nothing else in the library depends on
this package.
"""
