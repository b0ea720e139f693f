"""Batch jobs over a folder of tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that also write files accept ``output_dir``;
if it is omitted, they write to a new folder under the cluster's shared checkpoint folder and log its path.
Each ``*_sql`` module holds DuckDB reference queries that the tests use to verify the exact (non-approximate) jobs
in the corresponding module.
"""
