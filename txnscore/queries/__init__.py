"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. Queries that can be expressed in SQL
have a matching `*_SQL` constant in the DuckDB dialect; the tests compare the two results.
"""
