"""Runnable queries over a folder of Parquet tables.

Every function takes ``(spark, root)`` plus keyword parameters and returns a
lazy DataFrame; ``root`` is the folder holding ``albums.parquet``,
``artists.parquet``, ``posts.parquet`` and the delivered-line tables. Jobs
that must persist a table take an output folder, defaulting to a folder below
the session's ``spark.checkpoint.dir``. Reference SQL (DuckDB dialect, tables
registered as views under their names) sits beside the queries it checks.
"""
