"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; `queries` applies them with
production settings to the tables of a folder.  Nothing else in canopy imports
this package.
"""
