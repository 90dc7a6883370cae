"""Column expressions: risk scoring, validation rules and name normalisation.

All are built from Spark's native functions, so they stay inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""
