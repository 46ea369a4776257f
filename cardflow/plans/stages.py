"""Shared batch stages over the landed topic table.

Copies of a record (same topic, partition, offset) in the landed table are
removed *after* each plan has projected to the columns it needs, so the
removing shuffle carries narrow rows instead of whole payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators import enrich, ingest
from cardflow.schema import AGGREGATE_COLUMNS, AGGREGATE_MESSAGE, RECORD_KEY, TXN_KEY
from cardflow.session import use_utc
from cardflow.sources.tables import read_table, read_topic


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, tables_dir)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def reviewed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's reviewed records, picked out before any payload is parsed."""
    reviews = table(spark, tables_dir, "txn_reviews").select(*RECORD_KEY)
    return topic(spark, tables_dir).join(reviews, RECORD_KEY, "left_semi")


def enriched_rows(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 30-column transaction rows of every record, copies not yet removed."""
    return enrich.enrich_transactions(ingest.flat_transactions(records, keep), keep)


def detail_rows(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Detail rows plus year of every record, copies not yet removed."""
    return enrich.project_detail_rows(enriched_rows(records, keep), keep)


def once(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per transaction (or per record, for record-level frames)."""
    return ingest.one_row_per(df, TXN_KEY if keys is None else keys)


def distinct_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """The record key plus a few columns, one row per record.

    Copies are equal in every column; comparing whole rows spares the sort that
    keeping the first row per key needs.
    """
    return records.select(*RECORD_KEY, *columns).distinct()


def detail(spark: SparkSession, tables_dir: str, columns: list[str],
           keep: list[str] | None = None) -> DataFrame:
    """Selected detail columns, one row per transaction.

    When only aggregate inputs are asked for, payloads are parsed with a
    schema narrowed to them, so the parser skips every other field.
    """
    keep = list(RECORD_KEY) if keep is None else keep
    schema = AGGREGATE_MESSAGE if set(columns) <= AGGREGATE_COLUMNS else None
    flat = ingest.flatten_users(
        ingest.explode_users(ingest.parse_messages(topic(spark, tables_dir), keep, schema), keep),
        keep)
    rows = enrich.project_detail_rows(enrich.enrich_transactions(flat, keep), keep)
    return rows.select(*keep, "pos", *columns).distinct()
