"""Operators that turn crawled text into training data for language models.

Each module holds one operator: exact and near duplicates, repeated passages,
lines that documents share, language identification, spelling variants, main
text of web pages, archive conversion, token files, byte-level BPE, nearest
neighbours, hard negatives and sequence packing. They take and return DataFrames; ``jobs`` applies them to a folder of tables.
"""
