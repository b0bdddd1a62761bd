"""Batch jobs over the standard tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write
output also accept a ``workdir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds plain DuckDB SQL reference queries for
the matching job module, which the tests use to verify its results.
"""
