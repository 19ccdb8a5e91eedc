"""Operators that preprocess a text corpus for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator
reads only its documented columns, so additional columns can have any name.
"""
