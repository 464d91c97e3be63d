"""Operators for preparing text and vectors as training data.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of input tables.  Nothing else in the library imports this package.
"""
