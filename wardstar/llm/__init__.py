"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, vectors or token
files; ``queries`` applies them to the tables of a folder. Nothing else in the
library imports this package.
"""
