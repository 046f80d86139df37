"""Runnable jobs.

Each job takes a session and the folder holding the input tables
(``<table>.parquet``), plus its own parameters, and returns the DataFrame it
produced or published.  Jobs that write put their output under the shared
folder from ``spark.checkpoint.dir``.
"""
