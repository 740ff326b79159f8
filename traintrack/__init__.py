"""traintrack: staff-training records on Spark.

Extracts training records from the relational sources, scores the four tests,
publishes them as JSON messages on a log, curates the log, and keeps a
current-state table up to date through replayable keyed upserts. The same
DataFrame functions serve batch jobs and Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
