"""Runnable entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Parameters that
a production run passes in (salt, run time, business day, window) take the
defaults in :mod:`orderflow.jobs.defaults`; the transformations themselves
live in :mod:`orderflow.plans` and take them as arguments.
"""
