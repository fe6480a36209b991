"""Runnable jobs: each takes a Spark session and a folder of source tables.

The folder holds one Parquet table per name (order_lines,
segment_assignments, slice_requests, and the star-schema tables).  Results
that a job stores go under the shared folder named by spark.checkpoint.dir.
"""
