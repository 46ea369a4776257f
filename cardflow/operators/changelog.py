"""Reading back the stored changelogs of running aggregates.

A running aggregate in update mode appends, per micro-batch, one document
per changed key holding the *cumulative* value.  The right current value of
a key is therefore its newest document (``latest``).  Summing the newest N
documents (``sum_recent``) overstates totals; it is kept to reproduce the
summed dashboard figures, for comparison.

Document ids are 24 hex digits: 8 of creation seconds, 10 identifying the
writer process and 6 of a counter, so ordering ids as text orders documents
by time, then writer, then counter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def writer_of(doc_id: Column) -> Column:
    """The writer process part of a document id (characters 9 to 18)."""
    return F.substring(doc_id, 9, 10)


def created_at(doc_id: Column) -> Column:
    """Creation time of a document id: its first 8 hex digits as epoch seconds."""
    return F.timestamp_seconds(F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("bigint"))


def latest_per_key(docs: DataFrame, keys: list[str], measure: str,
                   order: str = "_id") -> DataFrame:
    """Each key's measure from its newest document (greatest ``order``).

    ``max_by`` is a partial aggregate, so a hot key is folded map-side.
    """
    return docs.groupBy(*keys).agg(F.max_by(F.col(measure), F.col(order)).alias(measure))


def recent_documents(docs: DataFrame, n: int = 100, order: str = "_id") -> DataFrame:
    """The n newest documents (a top-n: Spark keeps n rows per task, then merges)."""
    return docs.orderBy(F.col(order).desc()).limit(n)


def sum_recent(docs: DataFrame, key: str, measure: str, n: int = 100,
               order: list[Column] | None = None) -> DataFrame:
    """The summed figure: per key, the sum of the newest n documents' running values."""
    order = [F.col("_id").desc()] if order is None else order
    recent = docs.orderBy(*order).limit(n)
    return (recent.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(measure).cast("bigint").alias(measure)))


def writer_runs(docs: DataFrame, key: str = "tran_year",
                measure: str = "tran_year_count") -> DataFrame:
    """One row per writer: time span, documents, distinct keys and largest count."""
    with_writer = docs.select(
        writer_of(F.col("_id")).alias("writer"),
        created_at(F.col("_id")).alias("created"), key, measure)
    return with_writer.groupBy("writer").agg(
        F.min("created").alias("first_seen"),
        F.max("created").alias("last_seen"),
        F.count(F.lit(1)).alias("docs"),
        (F.countDistinct(key)
         + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).cast("bigint").alias("years"),
        F.max(measure).alias("max_count"),
    )


def replay_duplicates(docs: DataFrame, key: str = "tran_year",
                      measure: str = "tran_year_count") -> DataFrame:
    """Documents written more than once by one writer with the same key and count."""
    grouped = docs.groupBy(writer_of(F.col("_id")).alias("writer"), key, measure).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"))
    return grouped.where(F.col("copies") > 1)


def true_totals(docs: DataFrame, key: str = "tran_year",
                measure: str = "tran_year_count") -> DataFrame:
    """Per key, the sum over writers of each writer's final count."""
    per_writer = docs.groupBy(writer_of(F.col("_id")).alias("writer"), key).agg(
        F.max_by(F.col(measure), F.col("_id")).alias("final"))
    return per_writer.groupBy(key).agg(
        F.sum("final").cast("bigint").alias(measure),
        F.count(F.lit(1)).alias("writers"))


def fold_into_snapshot(snapshot: DataFrame | None, increment: DataFrame, key: str,
                       measure: str) -> DataFrame:
    """Fold newer documents into a snapshot of one document per key.

    The snapshot holds, per key, the document with the greatest ``_id``; a
    fold keeps the greater of the stored and incoming one, so any split of
    the history into increments gives the same snapshot.
    """
    incoming = increment.select(key, "_id", measure)
    rows = incoming if snapshot is None else snapshot.select(key, "_id", measure).unionByName(incoming)
    return rows.groupBy(key).agg(
        F.max("_id").alias("_id"),
        F.max_by(F.col(measure), F.col("_id")).alias(measure))


def latest_batch_per_key(changelog: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Each key's value from its row with the greatest batch id."""
    return latest_per_key(changelog, keys, measure, order="batch_id")


def cumulative_by_batch(batch_counts: DataFrame, key: str, measure: str) -> DataFrame:
    """Turn per-batch increments (batch_id, key, measure) into running totals.

    The input is already aggregated to one row per batch and key, so the
    window runs over few rows per key.
    """
    w = Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return batch_counts.select(
        "batch_id", key, F.sum(measure).over(w).cast("bigint").alias(measure))


def typed_changelog(docs: DataFrame, name: str, value: str) -> DataFrame:
    """Every document of one changelog in the layout that all changelogs share."""
    def field(column: str, kind: str):
        known = F.col(column) if column in docs.columns else F.lit(None)
        return known.cast(kind).alias(column)

    return docs.select(F.lit(name).alias("changelog"), "_id", field("tran_year", "int"),
                       field("nationality", "string"), F.col(value).cast("bigint").alias("value"))
