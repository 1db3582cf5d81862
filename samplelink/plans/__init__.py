"""Batch jobs.

Each job takes a Spark session and a table source and returns a DataFrame. Jobs that publish output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``.sql`` files are simple reference implementations in DuckDB SQL, used by the tests.
"""
