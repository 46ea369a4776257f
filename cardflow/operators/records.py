"""Record-level checks on the landed topic: parse losses, drift, lateness, skew.

Ordered computations (lateness within a partition, activity of a user key)
never put all rows of a partition or key into one task: rows are split into
fixed ranges (of offsets or of time), ordered within each range, and a small
per-range summary carries the state from range to range.  Sessions need only
such summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cardflow.schema import MESSAGE_FIELDS, RECORD_KEY, TRAN_DETAIL_FIELDS, USER_FIELDS

def users_in(msg: str = "msg") -> F.Column:
    """Transaction rows a parsed message yields: its number of results elements."""
    return F.coalesce(F.greatest(F.size(F.col(f"{msg}.results")), F.lit(0)), F.lit(0))


def corrupt_record_report(per_record: DataFrame) -> DataFrame:
    """Per (partition, hour): records and how many were null, unparsable, damaged or empty.

    ``per_record`` holds one row per record with ``partition``, ``timestamp``,
    ``kind`` (see ``parse_messages``) and ``txn``, the transaction rows it yields.
    """
    rows = per_record.select(
        "partition", F.date_trunc("hour", F.col("timestamp")).alias("hour"), "kind", "txn")

    def n(kind: str) -> F.Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(f"{kind}_n")

    out = rows.groupBy("partition", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        n("null_value"), n("unparsable"), n("damaged"), n("no_results"),
        F.sum("txn").cast("bigint").alias("transactions"))
    return out.select(
        "partition", "hour", "records",
        F.col("null_value_n").alias("null_values"),
        F.col("unparsable_n").alias("unparsable"),
        F.col("damaged_n").alias("damaged"),
        F.col("no_results_n").alias("no_results"),
        "transactions")


def quarantine_reason(kind: F.Column) -> F.Column:
    """Why a record is quarantined (null when it is clean)."""
    return (F.when(kind == "null_value", "null_value")
            .when(kind.isin("unparsable", "damaged"), "corrupt")
            .when(kind == "no_results", "no_results"))


_USER_KEYS = "struct<results:array<struct<user:map<string,string>>>>"


def drift_findings(records: DataFrame) -> DataFrame:
    """One row per record and finding: an unknown key or a missing layout field.

    Only payloads that are one complete JSON object are inspected.  Levels
    are ``top``, ``tran_detail`` and ``user``; names below the top carry the
    level as a prefix (``tran_detail.NAME``, ``user.NAME``).  Findings are a
    function of the payload alone, so copies of a record give identical rows.
    """
    payload = F.col("value").cast("string")
    top = F.json_object_keys(payload)
    base = records.select(
        *RECORD_KEY, F.to_date(F.col("timestamp")).alias("day"), payload.alias("p"),
        top.alias("top_keys")).where(F.col("top_keys").isNotNull())
    detail = F.json_object_keys(F.get_json_object(F.col("p"), "$.tran_detail"))
    users = F.from_json(F.col("p"), _USER_KEYS).getField("results")
    user_keys = F.transform(users, lambda e: F.map_keys(e.getField("user")))
    base = base.select(
        *RECORD_KEY, "day", "top_keys",
        detail.alias("detail_keys"),
        F.array_distinct(F.flatten(F.filter(user_keys, lambda k: k.isNotNull()))).alias("user_keys"))

    def level(name: str, keys: F.Column, fields: list[str], prefix: str,
              missing: F.Column) -> F.Column:
        layout = F.array(*[F.lit(f) for f in fields])
        unknown = F.transform(F.array_except(F.coalesce(keys, F.array().cast("array<string>")),
                                             layout),
                              lambda k: F.struct(F.lit(name).alias("level"),
                                                 F.concat(F.lit(prefix), k).alias("name"),
                                                 F.lit("unknown").alias("kind")))
        lacking = F.transform(missing,
                              lambda k: F.struct(F.lit(name).alias("level"),
                                                 F.concat(F.lit(prefix), k).alias("name"),
                                                 F.lit("missing").alias("kind")))
        return F.concat(unknown, lacking)

    empty = F.array().cast("array<string>")
    top_layout = F.array(*[F.lit(f) for f in MESSAGE_FIELDS])
    detail_layout = F.array(*[F.lit(f) for f in TRAN_DETAIL_FIELDS])
    user_layout = F.array(*[F.lit(f) for f in USER_FIELDS])
    missing_top = F.array_except(top_layout, F.col("top_keys"))
    missing_detail = F.array_except(detail_layout, F.coalesce("detail_keys", empty))
    # Keys of all the record's users together: one that has the field is enough.
    missing_user = F.array_except(user_layout, F.coalesce("user_keys", empty))
    findings = F.concat(
        level("top", F.col("top_keys"), MESSAGE_FIELDS, "", missing_top),
        level("tran_detail", F.col("detail_keys"), TRAN_DETAIL_FIELDS, "tran_detail.",
              missing_detail),
        level("user", F.col("user_keys"), USER_FIELDS, "user.", missing_user))
    per_record = base.select(*RECORD_KEY, "day", F.explode(F.array_distinct(findings)).alias("f"))
    return per_record.select(*RECORD_KEY, "day", "f.level", "f.name", "f.kind")


def drift_counts(findings: DataFrame) -> DataFrame:
    """Records per (day, level, name, kind) from one row per record and finding."""
    return (findings.groupBy("day", "level", "name", "kind")
            .agg(F.count(F.lit(1)).alias("records")))


def late_records(records: DataFrame, bound_seconds: float = 600.0,
                 range_size: int = 100_000) -> DataFrame:
    """Records whose create time lags the latest earlier record of their partition.

    ``high`` is the largest timestamp among records of the same topic and
    partition with a smaller offset.  Offsets are split into ranges of
    ``range_size``: a window orders each range, and a running maximum over the
    per-range maxima (a small table) supplies what came before the range.
    """
    rng = F.floor(F.col("offset") / F.lit(range_size)).alias("rng")
    rows = records.select("topic", "partition", "offset", "timestamp", rng)
    within = Window.partitionBy("topic", "partition", "rng").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = rows.withColumn("local_high", F.max("timestamp").over(within))
    per_range = rows.groupBy("topic", "partition", "rng").agg(F.max("timestamp").alias("range_max"))
    before = Window.partitionBy("topic", "partition").orderBy("rng").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_range.select("topic", "partition", "rng",
                             F.max("range_max").over(before).alias("carry_high"))
    joined = local.join(carry, ["topic", "partition", "rng"], "inner")
    high = F.greatest(F.col("local_high"), F.col("carry_high"))
    lag = (F.unix_micros(high) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    return (joined.select("topic", "partition", "offset", "timestamp", high.alias("high"),
                          lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > F.lit(float(bound_seconds))))


def payload_digest(value: F.Column) -> F.Column:
    """A stand-in for the payload bytes in grouping: SHA-256 digest plus byte length."""
    return F.struct(F.sha2(value, 256).alias("sha256"), F.octet_length(value).alias("len"))


def redelivered(records: DataFrame) -> DataFrame:
    """Groups of records with the same key and payload bytes at different offsets.

    ``records`` holds one row per record with ``partition``, ``offset``,
    ``key`` and ``digest`` (see :func:`payload_digest`, null for null
    payloads).  Grouping by digest keeps the shuffle at a few dozen bytes per
    record instead of the payload.
    """
    rows = records.where(F.col("digest").isNotNull())
    per_part = rows.groupBy("key", "digest", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_off"),
        F.max("offset").alias("last_off"))
    grouped = per_part.groupBy("key", "digest").agg(
        F.min("partition").alias("partition"),
        F.min_by(F.col("first_off"), F.col("partition")).alias("offset"),
        F.sum("n").cast("bigint").alias("copies"),
        F.min_by(F.col("last_off"), F.col("partition")).alias("last_offset"))
    return grouped.where(F.col("copies") >= 2).select("partition", "offset", "copies", "last_offset")


def partition_hourly_throughput(records: DataFrame) -> DataFrame:
    """Per (partition, hour): records, payload bytes, distinct keys, hot-key records, offsets.

    ``records`` holds one row per record with ``bytes``, the payload length.

    Counting per key first folds a hot key map-side before the shuffle.
    """
    rows = records.select("partition", F.date_trunc("hour", F.col("timestamp")).alias("hour"),
                          "key", "offset", "bytes")
    per_key = rows.groupBy("partition", "hour", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return per_key.groupBy("partition", "hour").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("top_key_records"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"))


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per key: a gap of ``gap_seconds`` or more starts a new one.

    Events are first folded into time buckets half a gap wide.  No gap fits
    inside a bucket, so comparing neighbouring buckets is exact.  A hot key
    leaves one row per bucket, however many events it has.
    """
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_seconds * 500_000))
    buckets = events.groupBy(F.col(key).alias("k"), bucket.alias("bucket")).agg(
        F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("k").orderBy("bucket")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(w))
    started = buckets.withColumn(
        "start", F.when(silence < gap_seconds * 1_000_000, None).otherwise(F.col("first")))
    # Starts grow with time, so the largest so far is the current session's.
    in_session = started.withColumn("session_start", F.max("start").over(w))
    return in_session.groupBy("k", "session_start").agg(
        F.max("last").alias("_last"), F.sum("n").alias("records")).select(
        F.col("k").alias(key), "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        "records")


def activity_so_far(records: DataFrame, range_seconds: int = 900) -> DataFrame:
    """Each record's place among its key's records, and the seconds since the one before.

    ``records`` has one row per record with ``key`` and ``timestamp``; other
    columns stay.  Records go by time, then topic, partition and offset.  Adds
    ``records_so_far`` (this one included) and ``gap_seconds`` (null for the
    first).  Both are null for a null key.  A key's time is cut into ranges of
    ``range_seconds``; counts and last times are carried from range to range.
    """
    rng = F.floor(F.unix_micros("timestamp") / F.lit(range_seconds * 1_000_000))
    # Rows without a key need no order: spread them by offset.
    spread = F.when(F.col("key").isNull(), F.col("offset")).otherwise(rng)
    rows = records.withColumn("_rng", spread)
    within = Window.partitionBy("key", "_rng").orderBy("timestamp", *RECORD_KEY)
    local = (rows.withColumn("_place", F.row_number().over(within))
             .withColumn("_before", F.lag("timestamp").over(within)))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where(F.col("key").isNotNull())
               .groupBy(F.col("key").alias("_key"), F.col("_rng").alias("_range"))
               .agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_last"))
               .select("_key", "_range", F.sum("_n").over(earlier).alias("_earlier"),
                       F.max("_last").over(earlier).alias("_carried")))
    joined = local.join(carried, (F.col("key") == F.col("_key")) & (F.col("_rng") == F.col("_range")),
                        "left")
    before = F.coalesce("_before", "_carried")
    known = F.col("key").isNotNull()
    return joined.select(
        *records.columns,
        F.when(known, F.coalesce("_earlier", F.lit(0)) + F.col("_place")).alias("records_so_far"),
        F.when(known, (F.unix_micros("timestamp") - F.unix_micros(before)) / F.lit(1_000_000.0))
        .alias("gap_seconds"))


def schema_drift(records: DataFrame) -> DataFrame:
    """Per (day, level, name, kind): records showing an unknown key or missing a layout field."""
    return drift_counts(drift_findings(records))
