"""opsframe: Spark-native analytics for database and service operations data.

Query logs, profiler output, metric samples, traces, cluster logs, session polls
and table snapshots become DataFrames; the operators here are plain
``DataFrame -> DataFrame`` transformations built from Spark SQL expressions, so
Catalyst plans them and they scale with the cluster.

Layout:
  functions/  column expressions (statement fingerprints, document shapes, masks)
  plans/      reusable plan shapes: deduplication, exact quantiles, sequences
  operators/  the analyses, grouped by area
  sources/    readers and writers for tables and raw log text
  streaming/  Structured Streaming versions of the continuous jobs
  jobs/       end-to-end reports that read a folder of tables by name
"""

__version__ = "0.1.0"
