"""Predefined queries over a data directory. Each takes a SparkSession and the directory, and returns a DataFrame.

Queries that write output use the shared scratch directory and return the data read back from it; the data directory
is never modified. Where a query can be expressed in plain SQL, an adjacent constant holds the equivalent DuckDB query,
and the tests compare their results.
"""
