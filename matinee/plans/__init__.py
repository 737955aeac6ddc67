"""Predefined Spark jobs.

Each job takes a session and ``data_dir``, the source table directory, and returns a DataFrame. Jobs that persist data
also take ``output_dir``; without it, their outputs last only as long as the Spark application. Each job module has a
companion ``*_sql`` module of plain DuckDB reference queries, which the tests compare the job results against.
"""
