"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters.  ``reports`` applies the operators to the tables of a
folder (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
