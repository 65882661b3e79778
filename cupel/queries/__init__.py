"""Predefined queries. Each takes a SparkSession and a directory of source tables and returns a DataFrame.

Queries that run a job write its tables to a new directory under `spark.checkpoint.dir`. The `..._SQL`
constant next to a query is its DuckDB reference implementation; the tests compare their results.
"""
