"""Predefined reports and jobs, each callable as ``query(spark, data_dir)`` on a directory of exported tables.

Jobs that write use a new store under ``spark.checkpoint.dir`` and return their output. Where a result can be expressed
in SQL, a ``<QUERY>_SQL`` constant next to the query holds the DuckDB reference SQL, and the tests compare the two.
"""
