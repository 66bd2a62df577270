"""Preparation of text corpora for language-model training: filtering, deduplication, packing and formatting.

Each module holds one operator that takes DataFrames and returns a DataFrame keyed by the caller's row ids;
``jobs`` applies them to a folder of tables.  Large intermediate results are written under
``spark.checkpoint.dir``, so a lost executor repeats tasks instead of the whole job.
"""
