"""Prepare text corpora for language-model training: filtering, deduplication, mixing, tokenization and search.

Unless documented otherwise, operators treat null text as empty, process text of any length without truncation, return
an empty result for empty input, and ignore any extra columns regardless of their names.
"""
