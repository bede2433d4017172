"""Preparation of language-model training text: filters, deduplication, archives, tokens.

Every module holds one operator that takes and returns DataFrames; ``jobs`` applies each of
them to a folder of landed tables.
"""
