"""Batch jobs, organized into one package per domain.

In each package, the core modules take DataFrames, directory paths and a :class:`~ledgerlake.lake.Lake`.
``queries.py`` exposes them as ``(spark, data_dir)`` entry points that run on a data directory. Each
query has a ``.sql`` file of the same name, which the tests use as an independent reference implementation.
"""
