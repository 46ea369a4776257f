"""Analytical jobs: event-time windows, sketches, outliers, identity links and fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.scalars import email_key
from cardflow.operators import baskets, fraud, identity, ingest, quantiles, windows
from cardflow.operators import changelog as changelog_ops
from cardflow.plans.stages import (
    detail, detail_rows, enriched_rows, once, reviewed_messages, table, topic)
from cardflow.plans.transactions import TRANSACTIONS_SQL
from cardflow.schema import AGGREGATE_MESSAGE, RECORD_KEY, TXN_KEY
from cardflow.session import checkpoint_root, materialize, new_run_dir, write_once

# Hour-batches of the rebuilt changelog count from this instant (UTC).
DEFAULT_BATCH_ANCHOR = "2026-10-01 00:00:00"


def _detail_with_time(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    keep = [*RECORD_KEY, "timestamp"]
    rows = detail_rows(topic(spark, tables_dir), keep)
    return once(rows.select(*keep, "pos", *columns))


def sales_per_minute_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and exact sales per one-minute window of record time."""
    rows = _detail_with_time(spark, tables_dir, ["tran_amount"])
    return windows.sales_per_window(rows, "timestamp", "1 minute")


def sliding_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per nationality over 10-minute windows sliding every 5 minutes."""
    rows = _detail_with_time(spark, tables_dir, ["nationality", "tran_amount"])
    out = windows.sales_per_window(rows, "timestamp", "10 minutes", "5 minutes", ["nationality"])
    return out.drop("amount_rows")


def running_totals_by_hour_batch(spark: SparkSession, tables_dir: str,
                                 anchor: str = DEFAULT_BATCH_ANCHOR) -> DataFrame:
    """The yearly-count changelog rebuilt in batch, one stand-in micro-batch per hour."""
    rows = _detail_with_time(spark, tables_dir, ["tran_year", "tran_amount"])
    per_batch = (rows.select(windows.batch_of_hour("timestamp", anchor).alias("batch_id"),
                             "tran_year", "tran_amount")
                 .groupBy("batch_id", "tran_year")
                 .agg(F.count("tran_amount").alias("tran_year_count")))
    return changelog_ops.cumulative_by_batch(per_batch, "tran_year", "tran_year_count")


def year_series_latest_from_stream_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts served from a changelog rebuilt from the topic: latest batch per year."""
    log = running_totals_by_hour_batch(spark, tables_dir)
    return changelog_ops.latest_batch_per_key(log, ["tran_year"], "tran_year_count")


def year_series_sum_recent_from_stream_changelog(spark: SparkSession, tables_dir: str,
                                                 n: int = 100) -> DataFrame:
    """The summed yearly figure (overstated) over a changelog rebuilt from the topic."""
    log = running_totals_by_hour_batch(spark, tables_dir)
    order = [F.col("batch_id").desc(), F.col("tran_year").desc_nulls_last()]
    return changelog_ops.sum_recent(log, "tran_year", "tran_year_count", n, order)


def approx_distinct_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct user names per nationality (2% error)."""
    # Copies of a record don't change a distinct count, so they needn't be removed.
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    return flat.groupBy("nationality").agg(
        F.approx_count_distinct("username", 0.02).alias("distinct_users"))


def approx_amount_percentiles_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of scaled amounts per card type (0.01% rank error)."""
    rows = once(enriched_rows(topic(spark, tables_dir)).select(
        *TXN_KEY, "tran_card_type", "tran_amount")).where(F.col("tran_amount").isNotNull())
    out = rows.groupBy("tran_card_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tran_amount", [0.5, 0.9, 0.99], 10000).alias("p"))
    return out.select("tran_card_type", "n", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def heavy_hitter_products(spark: SparkSession, tables_dir: str,
                          share: float = 0.01) -> DataFrame:
    """Raw products in more than ``share`` of transactions, with their counts.

    Counts are exact: a per-product count is folded map-side, so it costs no
    more than a sketch at this key cardinality.
    """
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    rows = once(flat.select(*TXN_KEY, F.col("product_id").alias("product_id_raw"))).where(
        F.col("product_id_raw").isNotNull())
    counts = materialize(rows.groupBy("product_id_raw").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count").alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("est_count") > F.col("n") * F.lit(share))
            .select("product_id_raw", "est_count"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products with common buyers, for recommendations and shelf planning."""
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    # Buying again, or a repeated delivery, adds nothing to a basket.
    purchases = flat.select("username", "product_id").dropna().distinct()
    return baskets.bought_together(write_once(purchases, "baskets"))


def amount_outliers_by_country(spark: SparkSession, tables_dir: str,
                               threshold: float = 5.0) -> DataFrame:
    """Transactions whose raw amount is far from their nationality's median (MAD rule)."""
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    # Read by four branches below: parse the topic once.
    rows = materialize(once(flat.select(*TXN_KEY, "nationality", F.col("tran_amount").alias("amount")))
                       .where(F.col("amount").isNotNull()))
    stats = quantiles.median_and_mad(rows, "nationality", "amount")
    joined = rows.join(stats, rows["nationality"].eqNullSafe(stats["nationality"])).select(
        *[rows[c] for c in TXN_KEY], rows["nationality"], "amount", "med", "mad")
    return (joined.where((F.col("mad") > 0)
                         & (F.abs(F.col("amount") - F.col("med")) > F.lit(threshold) * F.col("mad")))
            .withColumn("z", (F.col("amount") - F.col("med")) / F.col("mad")))


def linked_user_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names linked through a shared email, phone, cell or service number."""
    details = {
        "email": email_key("email"),
        **{name: F.regexp_replace(name, r"^\s+|\s+$", "") for name in ("phone", "cell", "PPS")},
    }
    # Further purchases and copies of a record add no link, so each contact is kept once.
    contacts = write_once(ingest.flat_transactions(topic(spark, tables_dir)).where(F.col("username").isNotNull())
                          .select("username", *[value.alias(name) for name, value in details.items()]).distinct(),
                          "contacts")
    nodes = contacts.select(F.col("username").alias("node")).distinct()
    edges = identity.detail_links(contacts, "username", {name: F.col(name) for name in details})
    labels = identity.connected_components(nodes, edges)
    return identity.identity_groups(labels, "username")


def fraud_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current fraud label per reviewed, existing transaction."""
    labels = fraud.current_labels(table(spark, tables_dir, "txn_reviews"))
    parsed = ingest.parse_messages(reviewed_messages(spark, tables_dir), schema=AGGREGATE_MESSAGE)
    txns = ingest.explode_users(parsed).select(*TXN_KEY)
    return labels.where(F.col("is_fraud").isNotNull()).join(txns, TXN_KEY, "left_semi")


def review_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose reviews disagree."""
    return fraud.review_conflicts(table(spark, tables_dir, "txn_reviews"))


def fraud_loss_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nationality: transactions, how many were reviewed and fraudulent, and the money lost."""
    rows = detail(spark, tables_dir, ["nationality", "tran_amount"])
    labels = fraud.current_labels(table(spark, tables_dir, "txn_reviews")).select(*TXN_KEY, "is_fraud")
    return fraud.loss_by_country(rows.join(labels, TXN_KEY, "left"))


def transaction_features(messages: DataFrame) -> DataFrame:
    """Model features for every transaction of the messages."""
    keep = [*RECORD_KEY, "timestamp", "key"]
    parsed = ingest.parse_messages(messages, keep)
    with_users = parsed.withColumn("n_users", F.size("msg.results"))
    flat = ingest.flatten_users(ingest.explode_users(with_users, [*keep, "n_users"]),
                                [*keep, "n_users"])
    return once(fraud.transaction_features(flat))


def fraud_model_train(spark: SparkSession, tables_dir: str,
                      model_dir: str | None = None) -> DataFrame:
    """Train on labelled transactions outside the hold-out, save the model, score the hold-out.

    The hold-out is every labelled transaction whose offset is divisible by 5.
    """
    model_dir = f"{new_run_dir(spark, 'fraud_model')}/model" if model_dir is None else model_dir
    checkpoint_root(spark)
    labels = (fraud.current_labels(table(spark, tables_dir, "txn_reviews"))
              .where(F.col("is_fraud").isNotNull()).select(*TXN_KEY, "is_fraud"))
    data = materialize(transaction_features(reviewed_messages(spark, tables_dir))
                       .join(labels, TXN_KEY).withColumn("label", F.col("is_fraud").cast("double")))
    held_out = F.col("offset") % 5 == 0
    model = fraud.train(data.where(~held_out))
    model.write().overwrite().save(model_dir)
    scored = fraud.score(model, data.where(held_out))
    return scored.select(*TXN_KEY, "is_fraud", "score")



# Reference SQL (DuckDB) over txn_reviews.

REVIEW_CONFLICTS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", coalesce(pos, 0) AS pos,
         lower(trim(outcome)) AS outcome, is_fraud, reviewed_at
  FROM txn_reviews
)
SELECT topic, "partition", "offset", pos, CAST(count(*) AS BIGINT) AS reviews,
       string_agg(DISTINCT outcome, ',' ORDER BY outcome) AS outcomes,
       CAST(min(reviewed_at) AS TIMESTAMP) AS first_at, CAST(max(reviewed_at) AS TIMESTAMP) AS last_at
FROM r GROUP BY topic, "partition", "offset", pos HAVING count(DISTINCT is_fraud) >= 2
"""

HEAVY_HITTER_PRODUCTS_SQL = TRANSACTIONS_SQL + """
, counts AS (
  SELECT product_id_raw, CAST(count(*) AS BIGINT) AS est_count
  FROM txn WHERE product_id_raw IS NOT NULL GROUP BY product_id_raw
)
SELECT product_id_raw, est_count FROM counts
WHERE est_count > 0.01 * (SELECT sum(est_count) FROM counts)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = TRANSACTIONS_SQL + """
, baskets AS (SELECT DISTINCT username, product_id_raw AS p FROM txn
              WHERE username IS NOT NULL AND product_id_raw IS NOT NULL),
holders AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, CAST(count(*) AS BIGINT) AS buyers,
       count(*) * (SELECT count(DISTINCT username) FROM baskets)
         / CAST(any_value(ha.n) * any_value(hb.n) AS DOUBLE) AS lift
FROM baskets a JOIN baskets b ON a.username = b.username AND a.p < b.p
JOIN holders ha ON ha.p = a.p JOIN holders hb ON hb.p = b.p
GROUP BY ALL
"""

RUNNING_TOTALS_BY_HOUR_BATCH_SQL = TRANSACTIONS_SQL + """
, per_batch AS (
  SELECT CAST(floor((epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00'))
                    / 3600000000.0) AS BIGINT) AS batch_id,
         tran_year, count(tran_amount) AS n
  FROM txn GROUP BY ALL
)
SELECT batch_id, tran_year,
       CAST(sum(n) OVER (PARTITION BY tran_year ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tran_year_count
FROM per_batch
"""

AMOUNT_OUTLIERS_BY_COUNTRY_SQL = TRANSACTIONS_SQL + """
, rows AS (SELECT topic, "partition", "offset", pos, nationality, amount_raw AS amount
           FROM txn WHERE amount_raw IS NOT NULL),
med AS (SELECT nationality, median(amount) AS med FROM rows GROUP BY nationality),
mad AS (
  SELECT r.nationality, median(abs(r.amount - m.med)) AS mad
  FROM rows r JOIN med m ON r.nationality IS NOT DISTINCT FROM m.nationality
  GROUP BY r.nationality
)
SELECT r.topic, r."partition", r."offset", r.pos, r.nationality, r.amount, m.med, d.mad,
       (r.amount - m.med) / d.mad AS z
FROM rows r
JOIN med m ON r.nationality IS NOT DISTINCT FROM m.nationality
JOIN mad d ON r.nationality IS NOT DISTINCT FROM d.nationality
WHERE d.mad > 0 AND abs(r.amount - m.med) > 5 * d.mad
"""

YEAR_SERIES_SUM_RECENT_FROM_STREAM_CHANGELOG_SQL = (
    "WITH log AS (" + RUNNING_TOTALS_BY_HOUR_BATCH_SQL + """),
recent AS (SELECT * FROM log ORDER BY batch_id DESC, tran_year DESC NULLS LAST LIMIT 100)
SELECT tran_year, CAST(sum(tran_year_count) AS BIGINT) AS tran_year_count
FROM recent WHERE tran_year IS NOT NULL GROUP BY tran_year
""")

FRAUD_LOSS_BY_COUNTRY_SQL = TRANSACTIONS_SQL + """
, labels AS (
  SELECT topic, "partition", "offset", coalesce(pos, 0) AS pos, is_fraud FROM txn_reviews
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset", coalesce(pos, 0)
                             ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT t.nationality, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(l.is_fraud) AS BIGINT) AS reviewed,
       CAST(count(*) FILTER (l.is_fraud = 1) AS BIGINT) AS frauds,
       count(*) FILTER (l.is_fraud = 1) / nullif(count(l.is_fraud), 0) AS fraud_rate,
       CAST(sum(CAST(t.tran_amount AS DECIMAL(28, 2))) FILTER (l.is_fraud = 1) AS DOUBLE)
         AS fraud_amount
FROM txn t LEFT JOIN labels l ON t.topic = l.topic AND t."partition" = l."partition"
                             AND t."offset" = l."offset" AND t.pos = l.pos
GROUP BY t.nationality
"""
