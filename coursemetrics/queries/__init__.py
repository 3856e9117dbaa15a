"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see ``sources.tables`` and ``storage.store``) and is treated as read-only.
Queries that run a job write its output to a new folder under ``spark.checkpoint.dir``. The salt
and the time zone come from the environment (see ``config``).
"""
