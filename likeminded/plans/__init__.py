"""End-to-end jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a matching ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
