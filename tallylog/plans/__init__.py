"""Jobs for the delivery service.

Every job is a function ``job(spark, tables, ...)`` that reads ``<tables>/<name>.parquet`` and
returns a DataFrame. Jobs that write data also take ``output``, which defaults to a new directory
in the shared scratch space. Each ``*_sql`` module contains the DuckDB reference queries that the
tests use to verify the corresponding job module.
"""
