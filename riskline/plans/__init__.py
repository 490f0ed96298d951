"""Runnable jobs.  Each takes ``(spark, tables_dir, **parameters)`` where ``tables_dir``
holds one ``<table>.parquet`` per input table, and returns a DataFrame.

Jobs that can be stated in SQL carry a ``*_SQL`` constant beside them: the same result
written as plain SQL over views named after the tables (DuckDB dialect), used by the
tests as an independent statement of what the job computes.  ``:salt`` in such SQL
stands for the quoted salt.
"""
