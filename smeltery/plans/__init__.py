"""Batch jobs for the municipality registry.

Each module contains DataFrame-to-DataFrame transformations, and jobs with the signature
``job(spark, data_dir)`` that run them on a directory of input tables. Jobs that write tables also
accept a ``warehouse``, defaulting to their own scratch warehouse.

Each module has a matching ``*_sql`` module with a DuckDB SQL reference implementation for tests.
"""
