"""Built-in queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files
accept an optional ``output_dir``, which defaults to a scratch directory.

A query's ``<QUERY>_SQL`` constant is its reference implementation in DuckDB SQL, written for
clarity rather than scalability. The tests validate query results against this reference.
"""
