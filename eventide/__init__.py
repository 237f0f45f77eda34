"""eventide: batch and streaming event pipelines on Spark.

Raw CSV lines, topic messages and landing files become typed DataFrames with
their bad records quarantined and counted; sums, counts and means are computed
per key over tumbling and sliding event-time windows; results land in text
files or catalog tables under declared schemas and create/write rules. Tables
can be loaded, exported, partitioned, clustered and queried in place.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans the whole job and the same function serves
a batch read and a stream.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "session"]
