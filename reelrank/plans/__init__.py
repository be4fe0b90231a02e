"""Batch jobs.

A job is a function from DataFrames to a DataFrame, plus a `run_<job>(spark, data_dir)` entry point
that passes it the site's tables. Entry points of jobs that write files also take an `output_dir`,
which defaults to a scratch directory. Where a job can be expressed in SQL, a reference query in
DuckDB's dialect is stored next to the code as `<job>.sql`, and the tests compare the two results.
"""
