"""Corpus preparation for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents`` and ``embeddings`` tables. Nothing else in the library
imports this package.
"""
