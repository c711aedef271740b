"""Predefined queries. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

A query that runs a job gives it a new warehouse under the cluster's shared directory and returns the job's output, so
the input directory is never modified. Each module has a matching `_sql` module with equivalent queries in DuckDB SQL;
the tests compare their results.
"""
