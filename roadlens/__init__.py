"""Road-checkpoint camera analytics on Spark.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
built-ins so that Catalyst can push filters into the scans, prune columns,
partially aggregate before each shuffle and pick join strategies at run time.

Modules:
    sources    readers for the pass table, camera registry, districts, tasks and
               the raw message feed; JDBC readers; file, table and JDBC sinks
    functions  column expressions: feed parsing, time buckets, packed
               histograms, task parameters, rounding
    operators  the analyses themselves (flow, roads, health, tracks, matching,
               sampling, data quality, ingest)
    plans      task-driven jobs and table-level entry points
    streaming  Structured Streaming jobs over the live feed
"""

__all__ = ["session"]
