"""hashflow: hashtag analytics for streams and tables of social posts on Spark.

Posts travel as UTF-8 JSON messages on a topic. This package decodes them,
counts hashtags exactly or approximately, ranks leaderboards, rebuilds history
and ingest statistics from archived records, keeps running counts in Structured
Streaming jobs, and generates or publishes post corpora. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's native expressions, so
the same code serves batch tables and streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
