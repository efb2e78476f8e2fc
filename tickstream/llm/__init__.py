"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``jobs`` runs them over the tables of a
data folder. Nothing outside this subpackage imports it.
"""
