"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and works on whole texts.  They share these
rules: a null text counts as an empty one, repeated rows are separate rows, an
empty table gives an empty result with the same columns, and columns that an
operator does not need are never read, so their names cannot clash.
"""
