"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes ``(spark, data_dir)`` and applies a plan to its input tables with default
parameters. Queries that publish output write it to scratch storage, then read it back and return
it. Each query's ``..._SQL`` constant holds the equivalent DuckDB SQL, used as a reference in tests.
"""
