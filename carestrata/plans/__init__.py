"""Pipeline jobs, grouped by subject area.

Each module contains transformations (DataFrames in, DataFrame out), jobs that write their results to
a layer, and queries that take ``(spark, data_dir)`` and run a job end to end from the landing zone.
Queries write any intermediate data to a new directory under ``spark.checkpoint.dir``.
"""
