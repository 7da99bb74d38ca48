"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`jobs` holds the
ready-made jobs over a folder of tables.
"""
