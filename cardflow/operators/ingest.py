"""From broker records to flat per-user rows.

All steps are narrow (no shuffle) and work on batch and streaming input
alike.  The landed topic table can hold exact copies of a record from
overlapping exports; :func:`one_row_per` removes them.  It is a shuffle, so
plans apply it after projecting to the columns they need.  Exact copies
yield identical rows at every step, so removing them late is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import (
    CORRUPT_COLUMN, MESSAGE, MESSAGE_COLUMNS, MESSAGE_WITH_CORRUPT, RECORD_KEY, USER, USER_LEAVES)

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def one_row_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key; for copies of a record every row is the same."""
    return df.dropDuplicates(keys)


def decode_payload(records: DataFrame) -> DataFrame:
    """Record identity, the value decoded as UTF-8, and whether the bytes were valid UTF-8."""
    payload = F.col("value").cast("string")
    return records.select(
        *RECORD_KEY,
        payload.alias("payload"),
        F.is_valid_utf8(payload).alias("is_valid_utf8"))


def parse_messages(records: DataFrame, keep: list[str] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Parse each payload against the fixed message schema.

    Adds ``msg`` (the parsed struct without the corrupt-text field) and
    ``is_corrupt``: the payload is not empty but did not fully match the
    schema (broken JSON, a mistyped field, a value that overflows).  Fields
    that did parse are kept.  ``kind`` classifies each record as one of
    ``null_value``, ``unparsable`` (nothing parsed), ``damaged`` (corrupt, but
    some field parsed), ``no_results`` (parsed, no users) or ``ok``.
    """
    keep = list(RECORD_KEY) if keep is None else keep
    schema = MESSAGE_WITH_CORRUPT if schema is None else schema
    parsed = F.from_json(F.col("value").cast("string"), schema, PARSE_OPTIONS)
    fields = [f.name for f in schema.fields if f.name != CORRUPT_COLUMN]
    df = records.select(*keep, parsed.alias("_m"), F.col("value").isNull().alias("_null"))
    msg = F.when(F.col("_m").isNotNull(), F.struct(*[F.col(f"_m.{f}").alias(f) for f in fields]))
    is_corrupt = ~F.col("_null") & (F.col("_m").isNull() | F.col(f"_m.{CORRUPT_COLUMN}").isNotNull())
    any_field = F.lit(False)
    for f in fields:
        any_field = any_field | F.col(f"_m.{f}").isNotNull()
    any_field = F.coalesce(any_field, F.lit(False))
    no_users = F.coalesce(F.size(F.col("_m.results")) <= 0, F.lit(True))
    kind = (F.when(F.col("_null"), "null_value")
            .when(is_corrupt & ~any_field, "unparsable")
            .when(is_corrupt, "damaged")
            .when(no_users, "no_results")
            .otherwise("ok"))
    return df.select(*keep, msg.alias("msg"), is_corrupt.alias("is_corrupt"), kind.alias("kind"))


def expand_message(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The parsed message's five top-level fields as columns (null for a null message)."""
    keep = list(RECORD_KEY) if keep is None else keep
    return parsed.select(*keep, "msg.*")


def explode_users(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``results``, with its position and the message fields.

    Messages with null or empty ``results`` give no rows.  An element without
    a user still gives a row, with a null user.
    """
    keep = list(RECORD_KEY) if keep is None else keep
    # The outer form plus a filter after the generator keeps Catalyst from
    # copying the JSON parse into an inferred pre-filter (one parse per payload).
    return parsed.select(
        *keep,
        F.posexplode_outer(F.col("msg.results")).alias("pos", "_elem"),
        _field(parsed, "msg.nationality").alias("nationality"),
        _field(parsed, "msg.seed").alias("seed"),
        _field(parsed, "msg.version").alias("version"),
        _field(parsed, "msg.tran_detail.tran_card_type").alias("tran_card_type"),
        _field(parsed, "msg.tran_detail.product_id").alias("product_id"),
        _field(parsed, "msg.tran_detail.tran_amount").alias("tran_amount"),
    ).where(F.col("pos").isNotNull()).select(
        *keep, "pos", F.col("_elem.user").alias("user"), *MESSAGE_COLUMNS)


def _field(df: DataFrame, path: str) -> F.Column:
    """A nested field, or a typed null when a narrowed parse schema left it out."""
    dtype = _find(MESSAGE, path.split(".")[1:])
    node = df.schema
    for part in path.split("."):
        names = {f.name: f.dataType for f in node.fields} if isinstance(node, T.StructType) else {}
        if part not in names:
            return F.lit(None).cast(dtype)
        node = names[part]
    return F.col(path)


def _find(struct: T.DataType, parts: list[str]) -> T.DataType:
    for part in parts:
        if isinstance(struct, T.ArrayType):
            struct = struct.elementType
        struct = {f.name: f.dataType for f in struct.fields}[part]
    return struct


def flatten_users(exploded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The user's 23 leaves under their leaf names, then the six message columns."""
    keep = list(RECORD_KEY) if keep is None else keep
    user = exploded.schema["user"].dataType
    leaves = []
    for name, path in USER_LEAVES:
        node, present = user, True
        for part in path.split("."):
            fields = {f.name: f.dataType for f in node.fields} if isinstance(node, T.StructType) else {}
            if part not in fields:
                present = False
                break
            node = fields[part]
        dtype = _find(USER, path.split("."))
        leaves.append((F.col(f"user.{path}") if present else F.lit(None).cast(dtype)).alias(name))
    return exploded.select(*keep, "pos", *leaves, *MESSAGE_COLUMNS)


def flat_transactions(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse, explode and flatten in one narrow step (no copies removed)."""
    keep = list(RECORD_KEY) if keep is None else keep
    return flatten_users(explode_users(parse_messages(records, keep), keep), keep)

