"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame -> DataFrame function; ``jobs``
applies them to the tables ``documents``, ``embeddings``, ``pages``,
``benchmark`` and ``labels``. Nothing else in the library imports this package.
"""
