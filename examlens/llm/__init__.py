"""Operators that prepare text, embeddings and web pages for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to a folder of tables. Nothing else in the package
imports this subpackage.
"""
