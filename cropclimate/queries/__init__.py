"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the landing and raw tables. Queries that wrap a job write its output to a
new scratch directory under ``spark.checkpoint.dir``; call the job in :mod:`cropclimate.plans` or
:mod:`cropclimate.streaming` directly to keep its tables. For each query with an exactly defined
result, the ``sql`` directory has a DuckDB reference implementation that the tests compare against.
"""
