"""Warehouse models defined as pure DataFrame transformations, with no I/O.

Each operator in a PySpark expression takes several JVM calls, so the large expressions that every
query needs are built once and cached. Do not mutate the values returned by the cached functions.
"""
