"""Operators that turn crawled or exported documents into language-model training data.

Each module holds one operator over a ``documents``-like DataFrame;
``queries`` applies every operator to a whole documents table with its
production parameters.
"""
