"""Structured Streaming jobs.

Each job is bound to one location, which stores its tables and checkpoints. ``start`` takes a
streaming DataFrame and ``read`` returns the current result. The predefined queries, which take
``(spark, data_dir)``, replay a standard table through a new job.
"""
