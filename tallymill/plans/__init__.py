"""Batch jobs, one package per domain.

In each package, `jobs` contains the entry points, which take a SparkSession and paths. Its sibling
modules implement the DataFrame transformations, and `expected_sql` provides DuckDB reference
queries that the tests compare against, for the results that SQL can express.
"""
