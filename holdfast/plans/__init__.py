"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that also write files accept
``output_dir``, which defaults to a new directory on the cluster's shared storage. Each ``*_sql`` module holds the
DuckDB reference queries that the tests use to verify the corresponding job module.
"""
