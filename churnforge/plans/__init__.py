"""Predefined queries. Each takes a SparkSession and a data directory (see `sources.tables`) and returns a DataFrame.

Queries that run a full job write its output to a new directory under `spark.checkpoint.dir`. Each module
has a matching `_sql` module with DuckDB reference queries, and the tests compare their results.
"""
