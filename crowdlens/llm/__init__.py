"""Corpus preparation for language-model training: archives, filters,
duplicate removal, scoring and token files.

Each module holds one operator with a general interface (DataFrames in and
out, production settings as parameters) and a query function of
``(spark, data_dir)`` that applies it to a whole table.
"""
