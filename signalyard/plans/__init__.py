"""Predefined queries, each taking a SparkSession and the directory containing the input tables.

Each subpackage defines its queries in ``queries`` and independent DuckDB reference queries in
``sql``, for every result that SQL can express. The tests compare the two.
"""
