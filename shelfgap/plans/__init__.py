"""Batch jobs and reports.

Each module provides functions that operate on DataFrames and storage paths, for reuse in other jobs, and
predefined queries that take ``(spark, data_dir)`` and read the standard tables from ``data_dir``.
"""
