"""Predefined queries that run each job against a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that publish tables write to a
temporary lake in the scratch directory and read their results back from it. The ``*_sql`` modules
provide independent reference implementations in DuckDB SQL, and the tests compare the results.
"""
