"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, folder)` and returns a DataFrame. Queries that run a job write its output
to a new directory under `spark.checkpoint.dir`. Where the result can be expressed in SQL, a DuckDB
reference query is defined alongside it and the tests compare the two.
"""
