"""Preparing text corpora for language models: filtering, de-duplication, mixing, tokenising, scoring.

Each module holds one operator with a general interface over a DataFrame and a
job of ``(spark, data_dir)`` that applies it to one of the corpus tables.
"""
