"""Operators that turn a web crawl into training data for a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite input
columns of the same name and never conflict with other input columns. Nothing else in the library depends
on this package.
"""
