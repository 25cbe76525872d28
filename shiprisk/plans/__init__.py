"""Runnable queries and batch jobs.

A query takes ``(spark, data_dir)`` and returns a DataFrame. A job also writes its results to ``output_dir``, which
defaults to a new directory in the shared scratch space.

The ``*_SQL`` constant next to a query is its DuckDB reference implementation. The tests compare their results.
"""
