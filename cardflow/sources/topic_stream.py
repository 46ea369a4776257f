"""Streaming sources of broker records.

``kafka_stream`` reads the live topic.  ``replay_stream`` reads a landed copy
of the topic as a file stream in offset order, which is how a backfill or a
test drives the same streaming jobs offline: :func:`publish_slices` writes the
records in offset slices, oldest slice first, and the file source takes
files oldest first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from cardflow.schema import RECORD_KEY, TOPIC_SCHEMA
from cardflow.session import delete_folder, new_run_dir
from cardflow.sources.fs import list_children

# A micro-batch of a replay holds about this many records at most.
RECORDS_PER_SLICE = 50_000_000
# A slice is written as one file per this many records.  One task sorts the
# records of a file in memory, whole payloads included: about 2 KB for each.
RECORDS_PER_FILE = 100_000


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", reader: DataStreamReader | None = None,
                 **options: str) -> DataFrame:
    """The message topic from Kafka, in the broker's record layout.

    Extra options pass through, e.g. ``maxOffsetsPerTrigger`` for back-pressure.
    Needs the Spark Kafka connector on the classpath.  ``reader`` defaults to
    ``spark.readStream``.
    """
    reader = spark.readStream if reader is None else reader
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


class Slice(NamedTuple):
    """One of the parts that a table is cut into: the rows whose ``part`` is ``number``."""

    part: Column
    number: int
    files: int


def _slices(part: Column, count: int, rows: int) -> list[Slice]:
    return [Slice(part, k, max(1, -(-rows // (count * RECORDS_PER_FILE)))) for k in range(count)]


def offset_slices(records: DataFrame, at_least: int = 4,
                  records_per_slice: int = RECORDS_PER_SLICE) -> list[Slice]:
    """Cut a landed topic into slices, oldest first.

    Each partition's offset range is cut into equal parts, so every slice holds
    each partition's next records.  Their number grows with the topic, so a
    slice stays within about ``records_per_slice`` rows.
    """
    # One row per topic partition.
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect()
    rows = sum(b["n"] for b in bounds)
    count = max(at_least, -(-rows // records_per_slice))
    parts = [F.when((F.col("topic") == b["topic"]) & (F.col("partition") == b["partition"]),
                    F.floor((F.col("offset") - b["lo"]) * count / (b["hi"] - b["lo"] + 1)))
             for b in bounds if b["lo"] is not None]
    return _slices(F.coalesce(F.lit(None).cast("bigint"), *parts), count, rows)


def time_slices(rows: DataFrame, time: str, count: int = 4) -> list[Slice]:
    """Cut any table into ``count`` equal spans of a timestamp column, oldest first."""
    low, high, n = rows.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time)), F.count("*")).first()
    if low is None:
        return _slices(F.lit(0), 1, n)
    return _slices(F.floor((F.unix_micros(time) - low) * count / (high - low + 1)), count, n)


def publish_slices(records: DataFrame, slices: list[Slice], landing_dir: str,
                   first: int = 0, keys: list[str] | None = None) -> int:
    """Write slices into the landing folder in order; returns the most files in a slice.

    One pass over the records sorts them into a folder per slice, with one
    shuffle that also brings copies of a record together; they are written once,
    as a broker would hold them.  Every file of a slice has a task of its own, so a
    task's share stays the same however large the topic is.  Each folder is then
    copied to the landing folder after the one before it.  A file stream takes older files first, so it
    reads the slices in order on any store.  ``slices`` are neighbours from one
    cut.  ``keys`` tell rows apart; they are the record's identity unless given.
    """
    spark = records.sparkSession
    keys = list(RECORD_KEY) if keys is None else keys
    sorted_dir = new_run_dir(spark, "slices")
    files = slices[0].files
    file = (F.col("_slice") - slices[0].number) * files + F.pmod(F.xxhash64(*keys), F.lit(files))
    (records.withColumn("_slice", slices[0].part.cast("int"))
     .where(F.col("_slice").between(slices[0].number, slices[-1].number))
     .withColumn("_file", file.cast("int"))
     .repartitionById(len(slices) * files, "_file").dropDuplicates(["_slice", "_file", *keys]).drop("_file")
     .write.partitionBy("_slice").parquet(sorted_dir))
    in_slices = spark.read.schema(T.StructType([*records.schema, T.StructField("_slice", T.IntegerType())])
                                  ).parquet(sorted_dir)
    most = 1
    for k, part in enumerate(slices, first):
        target = f"{landing_dir.rstrip('/')}/slice-{k:05d}"
        in_slices.where(F.col("_slice") == part.number).drop("_slice").write.mode("errorifexists").parquet(target)
        files = [n for n in list_children(spark, target) if n.endswith(".parquet")]
        most = max(most, len(files))
    delete_folder(spark, sorted_dir)
    return most


def replay_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1,
                  schema: T.StructType = TOPIC_SCHEMA) -> DataFrame:
    """The landed topic, or another landed table, as a file stream, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))
