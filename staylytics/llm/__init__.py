"""Preparation of text corpora for training language models.

Each module holds one operator (``DataFrame -> DataFrame``); ``jobs`` applies the operators to the
tables of a folder.  Operators accept nulls in any column, empty and very long texts, repeated
rows, empty tables and extra columns of any name; each docstring says what such rows give.
"""
