"""File-backed stores written once per micro-batch, keyed by batch id.

``foreachBatch`` is at-least-once: after a failure between a write and the
checkpoint commit, Spark hands the same batch id again.  Each batch therefore
overwrites its own ``batch_id=N`` folder, so a replayed batch replaces its
first write instead of adding to it.  A keyed store (detail rows) keeps, per
key, the row of the greatest batch id: an upsert.  The same write functions
can target an external keyed store (Cassandra, MongoDB) whose writes are
upserts on the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.sources.fs import list_children

# One task brings together about this many rows of a store.  It sorts them in
# memory: under 1 KB for each.
ROWS_PER_TASK = 200_000


def write_batch(df: DataFrame, batch_id: int, store_dir: str) -> None:
    """Write one micro-batch into its own folder, replacing any earlier write of it.

    Only the ``batch_id=N`` folder of this batch is replaced: a redelivered
    batch supersedes its own earlier, possibly partial, write.
    """
    df.write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/batch_id={int(batch_id)}")


def read_store(spark: SparkSession, store_dir: str, schema: T.StructType) -> DataFrame:
    """All batches of a store with their ``batch_id``; typed and empty before the first batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    batches = [n for n in list_children(spark, store_dir) if n.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", store_dir).parquet(store_dir)


def dealt_by_key(store: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key in one task, and more tasks the more rows the store holds.

    The session's shuffle partitions are the least number.  Rows are dealt before
    they are grouped: most keys have one row, so folding them first would only sort them twice.
    """
    tasks = -(-store.count() // ROWS_PER_TASK)
    if tasks > int(store.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return store.repartition(tasks, *keys)
    return store.repartition(*keys)


def upserted(store: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the greatest batch id (the store after upserts)."""
    values = [c for c in store.columns if c not in keys and c != "batch_id"]
    latest = dealt_by_key(store, keys).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def final_count_state(spark: SparkSession, checkpoint: str, keys: list[str],
                      measure: str) -> DataFrame:
    """The running counts held in a streaming aggregate's state store, read from its checkpoint.

    Each key's newest state version is the query's final running total.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.col(f"key.{k}").alias(k) for k in keys],
                        F.col("value.count").cast("bigint").alias(measure))
