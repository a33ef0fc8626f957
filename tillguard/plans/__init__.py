"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns its main result.

Jobs that also write tables take ``output_dir``, the path of a versioned store. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL,
the job's ``*_sql`` module provides a DuckDB reference query that the tests compare the job against.
"""
