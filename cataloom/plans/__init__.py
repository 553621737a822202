"""Predefined queries with the signature ``query(spark, tables)``.

``tables`` is the folder that contains the input tables as ``<name>.parquet``. Queries that write
results also accept ``output``, which defaults to a new folder in the shared workspace.

A constant ending in ``_SQL`` is the DuckDB reference implementation of the adjacent query, over
views named after the tables. The tests compare each query's result with its reference SQL.
"""
