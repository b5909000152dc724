"""Batch jobs, organized into one package per domain.

In each package, the modules define DataFrame transformations, `queries.py` runs them on a data
directory through `(spark, data_dir)` entry points, and `sql/` holds reference SQL for the tests.
"""
