"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames; ``jobs`` applies them
with production settings to the tables of a corpus folder.
"""
