"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its own general interface; ``queries``
binds the operators to the tables of a data folder.
"""
