"""Micro-batch writers for external keyed stores (Cassandra, MongoDB).

They plug into ``foreachBatch`` like the file-backed stores, with the same
idempotence: a Cassandra write is an upsert on the table's primary key, and
the MongoDB writer replaces documents by an id built from the batch id and
the group key.  The connectors must be on the classpath; connection
settings come from the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
MONGODB_FORMAT = "mongodb"

# Detail table keyed by the transaction identity, so replays overwrite rows.
DETAIL_TABLE_CQL = """
CREATE TABLE IF NOT EXISTS {keyspace}.{table} (
  topic text, partition int, offset bigint, pos int,
  user_id text, first_name text, last_name text, gender text, city text, state text,
  zip int, email text, nationality text, tran_card_type text, tran_date text,
  product_id text, tran_amount double,
  PRIMARY KEY ((topic, partition, offset), pos)
)
"""


def cassandra_batch_writer(keyspace: str, table: str,
                           options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending (upserting) each batch into a Cassandra table."""
    options = dict(options or {})

    def write(df: DataFrame, batch_id: int) -> None:
        (df.write.format(CASSANDRA_FORMAT).mode("append")
         .option("keyspace", keyspace).option("table", table)
         .options(**options).save())
    return write


def mongodb_changelog_writer(database: str, collection: str, keys: list[str],
                             options: dict[str, str] | None = None
                             ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function storing changed totals with their batch id in MongoDB.

    Documents are replaced by (batch_id, keys), so a replayed batch writes
    the same documents again instead of new ones.
    """
    options = dict(options or {})
    id_fields = ",".join(["batch_id", *keys])

    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.format(MONGODB_FORMAT).mode("append")
         .option("database", database).option("collection", collection)
         .option("operationType", "replace").option("upsertDocument", "true")
         .option("idFieldList", id_fields)
         .options(**options).save())
    return write
