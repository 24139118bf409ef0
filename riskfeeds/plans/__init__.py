"""Predefined pipelines that run on a directory of landing tables.

Each plan is a function ``(spark, tables) -> DataFrame``, where ``tables`` is the directory containing
``<feed>.parquet`` for each feed and ``report_archive.parquet``. Plans for jobs that write output run the whole
job in a new scratch directory and return its result, so they never modify production output.
"""
