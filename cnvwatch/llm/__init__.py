"""Preparing text corpora for training: extraction, scans, filters, de-duplication, search and tokenization.

Every module holds one operator that takes and returns DataFrames. `jobs`
applies each operator to its whole table.
"""
