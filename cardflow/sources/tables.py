"""Batch readers for the landed tables, always with declared schemas.

Declaring the schema keeps an empty or partly written folder typed, and lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic as landed: one row per broker record (copies included)."""
    return read_table(spark, tables_dir, "txn_messages")
