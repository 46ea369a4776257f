"""cardflow: card-transaction stream processing on Apache Spark.

Parse broker messages against a fixed schema, enrich them reproducibly,
archive them, keep running sales totals with replay-safe changelogs, serve
dashboard tables, and audit the data, in batch and Structured Streaming.
"""
