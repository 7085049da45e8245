"""Batch jobs for trip data.

Each module defines jobs, which take DataFrames or table names, and queries: functions of
``(spark, data_dir)`` that run a job on the datasets in a data directory and return its result. A
query writes its tables to a new :class:`~farelane.workspace.Workspace`. Each package's ``sql``
module provides equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
