"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or
conversations; ``queries`` applies them to stored tables.
"""
