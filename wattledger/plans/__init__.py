"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job use a new workspace in the cluster's shared directory. They start from the
data directory's stored tables and never modify them. Each query module has a ``*_sql`` counterpart
that computes the same results in plain DuckDB SQL as an independent check.
"""
