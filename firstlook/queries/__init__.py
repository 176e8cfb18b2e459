"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Queries that can be expressed in SQL are paired with a DuckDB reference query used by the tests.
"""
