"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it. Every operator takes DataFrames and
column names, reads only the columns it is told to, and leaves scheduling,
shuffles and storage to Spark.
"""
