"""Predefined queries over a directory containing the declared tables. Each takes ``(spark, data_dir)``.

Queries that write output use a new subdirectory of the cluster's shared directory. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a Spark-independent reference.
"""
