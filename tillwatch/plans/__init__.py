"""Predefined queries: functions of ``(spark, data_dir)`` that run one job or analysis on a data directory.

The data directory is never modified. Queries that write use a new directory under ``spark.checkpoint.dir`` and
return the output read back from there. Where a result can be expressed in plain SQL, an equivalent DuckDB statement
is defined next to the query, and the tests compare the two.
"""
