"""Operators that turn a crawl of documents into training data.

Each module holds one operator; :mod:`linkrank.llm.queries` applies them to
the tables of a folder.  Nothing else in the library imports this package.
"""
