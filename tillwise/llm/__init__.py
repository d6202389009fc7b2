"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames (or Columns);
``queries`` applies them to the tables of a corpus folder. Nothing outside this
subpackage depends on it.
"""
