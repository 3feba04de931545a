"""Operators for preparing text corpora: de-duplication, filtering, privacy and tokens.

Each module holds one operator over DataFrames and one query function
``(spark, root)`` that applies it to the whole ``documents`` table of a folder.
"""
