"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a
new directory under ``spark.checkpoint.dir`` and return the data read back from it.

The ``*_SQL`` constants are equivalent DuckDB queries over views named after the tables.
The library never runs them; the tests compare each query against its reference SQL.
"""
