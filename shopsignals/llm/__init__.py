"""Operators that prepare a text corpus for training a language model.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the ``documents``, ``embeddings`` and ``conversations`` tables
of a folder.
"""
