"""Preparing text corpora for language-model training.

Each module holds one table operator; ``jobs`` applies them to the corpus
tables ``documents`` and ``pages``.  Nothing outside this subpackage uses it.
"""
