"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
thin job of ``(spark, folder)`` that applies it to the folder's tables.
"""
