"""Entry points for all jobs and analyses, run against a directory of Parquet extracts.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write data create a new
lake in the shared scratch directory and return the output they read back. Most modules have a
companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in the tests.
"""
