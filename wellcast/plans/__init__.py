"""End-to-end batch jobs.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as reference results.
"""
