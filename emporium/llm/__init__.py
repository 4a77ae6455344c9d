"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to
the ``documents`` and ``pages`` tables of a folder.
"""
