"""Batch jobs.

Each job takes a SparkSession and the raw table directory, and returns a DataFrame. Jobs that write output
also take a ``target`` directory, which defaults to a new scratch directory. Each ``*_sql`` module defines
DuckDB reference queries for the matching job module, which the tests use to compute expected results.
"""
