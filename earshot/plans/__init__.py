"""Batch jobs. Each takes a SparkSession and an input folder and returns a DataFrame.

Jobs that write data accept an ``output`` folder. If it is omitted, they write to a new folder under
``spark.checkpoint.dir`` and log its path. A job module's companion ``*_sql`` module provides
equivalent DuckDB queries, which the tests use as a reference.
"""
