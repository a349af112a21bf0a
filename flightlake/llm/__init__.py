"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames or columns, and the
job that applies it to a folder of tables (``run_...(spark, folder)``).
"""
