"""Finding the first of a producer's repeated deliveries in a record stream.

Deliveries are equal when key and payload are, which are compared by key,
SHA-256 digest and length.  A streaming aggregate keeps each delivery's smallest
(partition, offset) in checkpointed state, without a time limit: a copy that
arrives days later still counts as a copy, and an earlier offset that arrives
later takes over.  State grows by about a hundred bytes per distinct delivery;
RocksDB keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY = ["key", "digest", "size"]
FIRSTS_SCHEMA = ("key binary, digest string, size int, "
                 "first struct<partition: int, offset: bigint, topic: string>")


def first_deliveries(records: DataFrame) -> DataFrame:
    """Per delivery its first record so far; null payloads are dropped."""
    return (records.where(F.col("value").isNotNull())
            .groupBy("key", F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("size"))
            .agg(F.min(F.struct("partition", "offset", "topic")).alias("first")))


def first_records(changes: DataFrame) -> DataFrame:
    """(topic, partition, offset) of each delivery's first record, from all stored changes."""
    firsts = changes.groupBy(*DELIVERY).agg(F.min("first").alias("first"))
    return firsts.select("first.topic", "first.partition", "first.offset")
