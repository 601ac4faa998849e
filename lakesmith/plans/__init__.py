"""Batch jobs.

A job is a function that takes a SparkSession and a source directory and returns a DataFrame. Jobs
that write tables also accept a `lake`; if it is omitted, they do a dry run in a new scratch lake.
The individual job steps take DataFrames and tables, and can be used on their own.

The `sql` directory next to each job defines its expected result in plain SQL (DuckDB dialect). The
tests validate the job's output against that reference query.
"""
