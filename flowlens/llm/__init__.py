"""Preparing text for training language models: cleaning, deduplication, tokens, archives and packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the stored
tables of a folder. Nothing outside this package depends on it.
"""
