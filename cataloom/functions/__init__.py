"""Column-level functions.

Outside the HTML parsing modules, functions take and return Spark SQL expression strings, so they
work in ``selectExpr``, ``where`` and ``spark.sql`` and are evaluated in the JVM.
"""
