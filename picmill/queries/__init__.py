"""Predefined queries over a dataset folder that contains one ``<table>.parquet`` per table.

Each is a function of ``(spark, sf_dir)`` that runs operators or a job on those tables using the
stub models. Jobs write under the session's shared folder. Where a query can be expressed in SQL,
the equivalent DuckDB statement is defined next to it, and the tests compare the two results.
"""
