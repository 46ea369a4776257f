"""Record-level jobs over the landed topic: parse losses, quarantine, drift, lateness, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import ingest, records
from cardflow.plans.stages import distinct_records, topic
from cardflow.plans.transactions import TRANSACTIONS_SQL
from cardflow.schema import AGGREGATE_MESSAGE, RECORD_KEY
from cardflow.session import materialize, new_run_dir
from cardflow.sources.fs import exists


def corrupt_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and hour, records lost or damaged in parsing, by kind."""
    parsed = ingest.parse_messages(topic(spark, tables_dir), [*RECORD_KEY, "timestamp"])
    narrow = parsed.select(*RECORD_KEY, "timestamp", "kind", records.users_in().alias("txn"))
    return records.corrupt_record_report(ingest.one_row_per(narrow, RECORD_KEY))


def quarantine_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once, with ``lane`` (clean or quarantine) and the quarantine reason."""
    recs = topic(spark, tables_dir)
    parsed = ingest.parse_messages(
        recs, [*RECORD_KEY, "key", "value", "timestamp", "timestampType"])
    reason = records.quarantine_reason(F.col("kind"))
    lanes = parsed.select(
        *RECORD_KEY, "key", "value", "timestamp", "timestampType", reason.alias("reason"),
        F.when(reason.isNull(), "clean").otherwise("quarantine").alias("lane"))
    return ingest.one_row_per(lanes, RECORD_KEY)


def quarantine_bad_records(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write clean records and the quarantine in one job; return the quarantine as written.

    Both land under ``out_dir`` partitioned by lane (``lane=clean``,
    ``lane=quarantine``), so the topic is parsed once for both outputs.
    """
    out_dir = f"{new_run_dir(spark, 'quarantine')}/out" if out_dir is None else out_dir
    quarantine_lanes(spark, tables_dir).write.mode("errorifexists").partitionBy("lane").parquet(out_dir)
    schema = "topic string, partition int, offset bigint, reason string, value binary"
    if not exists(spark, f"{out_dir}/lane=quarantine"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/lane=quarantine")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, message keys the fixed layout ignores or misses."""
    findings = records.drift_findings(topic(spark, tables_dir))
    # Copies of a record give identical findings: drop them on the narrow rows.
    once = ingest.one_row_per(findings, [*RECORD_KEY, "level", "name", "kind"])
    return records.drift_counts(once)


def late_record_report(spark: SparkSession, tables_dir: str,
                       bound_seconds: float = 600.0) -> DataFrame:
    """Records whose create time lags the latest earlier record of their partition."""
    recs = materialize(distinct_records(topic(spark, tables_dir), ["timestamp"]))
    return records.late_records(recs, bound_seconds)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the producer sent more than once at different offsets."""
    recs = topic(spark, tables_dir)
    narrow = recs.select(*RECORD_KEY, "key",
                         F.when(F.col("value").isNotNull(),
                                records.payload_digest(F.col("value"))).alias("digest"))
    return records.redelivered(ingest.one_row_per(narrow, RECORD_KEY))


def partition_hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes and hot-key share per partition and hour."""
    recs = topic(spark, tables_dir)
    narrow = recs.select(*RECORD_KEY, "key", "timestamp", F.octet_length("value").alias("bytes"))
    once = ingest.one_row_per(narrow, RECORD_KEY)
    return records.partition_hourly_throughput(once)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per user key, split by 30 minutes of silence."""
    recs = distinct_records(topic(spark, tables_dir), ["key", "timestamp"])
    keyed = recs.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("user_key"), "timestamp")
    return records.sessions(keyed, "user_key", "timestamp")


def user_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, how active its user key was up to then: features for the fraud model."""
    keep = [*RECORD_KEY, "key", "timestamp"]
    parsed = ingest.parse_messages(topic(spark, tables_dir), keep, AGGREGATE_MESSAGE)
    recs = materialize(parsed.select(*keep, records.users_in().alias("users")).distinct())
    # Users of one message share its values, so each record is ordered once.
    return (records.activity_so_far(recs).where(F.col("users") > 0)
            .select(*RECORD_KEY, F.explode(F.sequence(F.lit(0), F.col("users") - 1)).alias("pos"),
                    F.col("key").alias("user_key"), "records_so_far", "gap_seconds"))


# Reference SQL (DuckDB) over the landed topic registered as ``txn_messages``.

LATE_RECORD_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM txn_messages),
hi AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM rec
)
SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       CAST(high AS TIMESTAMP) AS high,
       (epoch_us(high) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM hi WHERE (epoch_us(high) - epoch_us("timestamp")) / 1000000.0 > 600
"""

REDELIVERED_MESSAGES_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM txn_messages
             WHERE value IS NOT NULL),
g AS (
  SELECT key, value, min(struct_pack(p := "partition", o := "offset")) AS first,
         CAST(count(*) AS BIGINT) AS copies
  FROM rec GROUP BY key, value HAVING count(*) >= 2
)
SELECT g.first.p AS "partition", g.first.o AS "offset", g.copies,
       (SELECT max(r."offset") FROM rec r
        WHERE r.key IS NOT DISTINCT FROM g.key AND r.value = g.value
          AND r."partition" = g.first.p) AS last_offset
FROM g
"""

PARTITION_HOURLY_THROUGHPUT_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", key, octet_length(value) AS bytes,
         CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS hour
  FROM txn_messages
),
per_key AS (
  SELECT "partition", hour, key, count(*) AS n FROM rec WHERE key IS NOT NULL GROUP BY ALL
),
top AS (SELECT "partition", hour, max(n) AS top_n FROM per_key GROUP BY ALL)
SELECT r."partition", r.hour, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(r.bytes), 0) AS BIGINT) AS bytes,
       CAST(count(DISTINCT r.key) AS BIGINT) AS distinct_keys,
       CAST(coalesce(any_value(t.top_n), 0) AS BIGINT) AS top_key_records,
       min(r."offset") AS min_offset, max(r."offset") AS max_offset
FROM rec r LEFT JOIN top t ON t."partition" = r."partition" AND t.hour = r.hour
GROUP BY r."partition", r.hour
"""

USER_SESSIONS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM txn_messages
             WHERE key IS NOT NULL),
k AS (SELECT decode(key, 'replace') AS user_key, "timestamp" AS ts FROM rec),
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS s
  FROM k WINDOW w AS (PARTITION BY user_key ORDER BY ts)
),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_key ORDER BY ts
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT user_key, CAST(min(ts) AS TIMESTAMP) AS session_start,
       CAST(max(ts) + INTERVAL 30 MINUTE AS TIMESTAMP) AS session_end,
       CAST(count(*) AS BIGINT) AS records
FROM numbered GROUP BY user_key, sid
"""

USER_ACTIVITY_FEATURES_SQL = TRANSACTIONS_SQL + """
, keyed AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" AS ts FROM txn_messages),
placed AS (
  SELECT topic, "partition", "offset", key,
         CASE WHEN key IS NOT NULL THEN CAST(row_number() OVER w AS BIGINT) END AS records_so_far,
         CASE WHEN key IS NOT NULL THEN (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000000.0 END
           AS gap_seconds
  FROM keyed WINDOW w AS (PARTITION BY key ORDER BY ts, topic, "partition", "offset")
)
SELECT t.topic, t."partition", t."offset", t.pos, p.key AS user_key, p.records_so_far, p.gap_seconds
FROM txn t JOIN placed p USING (topic, "partition", "offset")
"""
