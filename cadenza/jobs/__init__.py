"""Runnable jobs: each takes a SparkSession and the folder of raw input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the raw tables with their
declared schemas, type them as staging does, and hand the DataFrames to the plans in
``cadenza.plans``; jobs that write tables do so under the session's ``spark.checkpoint.dir``.
"""
