"""Named queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Where equivalent
DuckDB SQL exists, it is defined in the corresponding ``*_sql`` module, and the tests compare the
two results.
"""
