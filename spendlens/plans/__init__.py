"""End-to-end jobs.

``batch`` and ``replay`` hold the jobs over DataFrames and paths; ``jobs``
exposes every job as a function of ``(spark, tables_dir)`` reading the input
tables from a folder of parquet tables.
"""
