"""Batch reader for changelogs kept in a document store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from cardflow.sinks.external import MONGODB_FORMAT

CollectionReader = Callable[[str, StructType], DataFrame]


def mongodb_collection_reader(spark: SparkSession, database: str,
                              options: dict[str, str] | None = None,
                              reader: DataFrameReader | None = None) -> CollectionReader:
    """A function that reads one collection with declared types.

    Connection settings come from the caller as ``options``.  Needs the MongoDB
    connector on the classpath.  ``reader`` defaults to ``spark.read``.
    """

    def read(collection: str, schema: StructType) -> DataFrame:
        return ((spark.read if reader is None else reader).format(MONGODB_FORMAT).schema(schema)
                .option("database", database).option("collection", collection)
                .options(**(options or {})).load())
    return read
