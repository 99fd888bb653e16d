"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its general interface, and the report
that applies it to the tables of a data folder. Nothing else in the library
imports this subpackage.
"""
