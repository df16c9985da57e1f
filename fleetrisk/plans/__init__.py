"""End-to-end Spark jobs.

A job is a function ``job(spark, data_dir, ...)`` that reads ``NAME.parquet`` tables from ``data_dir`` and returns its
main result. Jobs that write tables also take ``out_dir``, which defaults to a new folder in the shared scratch space.
Each module has a companion ``MODULE_sql.py`` with equivalent DuckDB reference queries for the tests.
"""
