"""Batch jobs: silver enrichment, gold scoring and the reports built on them.

Each public job takes ``(spark, bronze_dir)`` and returns a DataFrame; the
``*_frame`` helpers take DataFrames so the same logic serves streams.
"""
