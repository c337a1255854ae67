"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing and sharding.

Each module holds one operator over DataFrames; ``jobs`` applies the operators to
the tables of a folder. Nothing outside this subpackage depends on it.
"""
