"""loglens: crawler runtime-log analytics on Apache Spark.

The package turns the raw lines shipped by API crawlers (and their compressed
archives) into a typed log table and answers operational questions about it:
volumes, failures, clients, access keys, repositories and a CSV watchlist of
interesting repositories.  Everything is expressed with DataFrame operations so
Catalyst plans it and the work scales out with the cluster.

Layout
------
``functions``  column expressions (tokenizing, timestamps, URL and CSV parsing)
``sources``    readers for the input tables and compressed archives
``operators``  reusable DataFrame operators (dedupe, counting, top-k, sessions, graphs)
``plans``      the queries themselves, as functions of DataFrames
``streaming``  Structured Streaming jobs
``jobs``       one entry point per query taking ``(spark, data_dir)``
"""

__all__ = ["jobs"]
