"""Batch jobs over the message topic: decoding, parsing, enrichment and sales aggregates.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions import scalars
from cardflow.functions.money import money_sum
from cardflow.operators import aggregates, customers, enrich, ingest, variants
from cardflow.plans.stages import detail, distinct_records, enriched_rows, once, topic
from cardflow.schema import DETAIL_COLUMNS, RECORD_KEY, SECRET_COLUMNS, TXN_KEY
from cardflow.session import new_run_dir


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text, with a validity flag."""
    records = distinct_records(topic(spark, tables_dir), ["value"])
    return ingest.decode_payload(records)


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's parse outcome: kind, corrupt flag and number of users."""
    records = topic(spark, tables_dir)
    parsed = ingest.parse_messages(records, [*RECORD_KEY, "timestamp"])
    out = parsed.select(
        *RECORD_KEY, "timestamp", "kind", "is_corrupt",
        F.coalesce(F.greatest(F.size("msg.results"), F.lit(0)), F.lit(0)).alias("users"))
    return once(out, RECORD_KEY)


def expand_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's parsed message as its five top-level columns."""
    parsed = ingest.parse_messages(topic(spark, tables_dir))
    return once(ingest.expand_message(parsed), RECORD_KEY)


def explode_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (record, user position) with the nested user and message fields."""
    parsed = ingest.parse_messages(topic(spark, tables_dir))
    return once(ingest.explode_users(parsed))


def flatten_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat per-user rows: identity, 23 user leaves, 6 message columns."""
    return once(ingest.flat_transactions(topic(spark, tables_dir)))


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-column enriched transaction rows with their identity."""
    return once(enriched_rows(topic(spark, tables_dir)))


def project_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail columns plus transaction year."""
    return detail(spark, tables_dir, [*DETAIL_COLUMNS, "tran_year"])


def pick_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate card list beside the keyed choice."""
    parsed = ingest.parse_messages(topic(spark, tables_dir))
    return once(enrich.pick_card_type(ingest.explode_users(parsed)))


def derive_ids_and_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw user name, product and amount beside the derived values."""
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    return once(enrich.derive_ids_and_amount(flat))


def tran_date_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration seconds as UTC date text and year."""
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    return once(enrich.tran_date_and_year(flat))


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_by_year(detail(spark, tables_dir, ["tran_year", "tran_amount"]))


def count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_by_country(detail(spark, tables_dir, ["nationality"]))


def count_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_by_card_type(detail(spark, tables_dir, ["tran_card_type"]))


def sales_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.sales_by_card_type(
        detail(spark, tables_dir, ["tran_card_type", "tran_amount"]))


def sales_by_year_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.sales_by_year_country(
        detail(spark, tables_dir, ["tran_year", "nationality", "tran_amount"]))


def all_aggregates_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = detail(spark, tables_dir, ["tran_year", "nationality", "tran_card_type", "tran_amount"])
    return aggregates.all_aggregates_one_pass(rows)


def archive_without_secrets(spark: SparkSession, tables_dir: str,
                            drop: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the archive without credentials, hashes and personal service numbers.

    The reduced rows are written as JSON lines under ``out_dir`` (a fresh
    folder by default) and returned as read back with their declared types.
    """
    drop = SECRET_COLUMNS if drop is None else drop
    out_dir = (f"{new_run_dir(spark, 'archive_without_secrets')}/archive" if out_dir is None
               else out_dir)
    rows = once(enrich.without_columns(enriched_rows(topic(spark, tables_dir)), drop))
    schema = rows.schema
    rows.write.mode("errorifexists").json(out_dir)
    return spark.read.schema(schema).json(out_dir)


def sampled_transaction_audit(spark: SparkSession, tables_dir: str,
                              fraction: float = 0.01) -> DataFrame:
    """A keyed, reproducible sample of transactions for manual audit."""
    rows = enriched_rows(topic(spark, tables_dir))
    return once(enrich.sample_transactions(rows, fraction))


def sales_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact total of scaled sales per original user name.

    One user may hold a large share of all traffic; the aggregate is folded
    map-side, so that user costs one partial row per task.
    """
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    rows = once(flat.select(
        *TXN_KEY, "username", scalars.scale_amount(F.col("tran_amount")).alias("tran_amount")))
    return rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("tran_amount").alias("amount_rows"),
        money_sum(F.col("tran_amount")).alias("total_sales"))


def top_products_by_sales(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k raw products with the largest exact scaled sales."""
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    rows = once(enrich.derive_ids_and_amount(flat).select(*TXN_KEY, "product_id_raw", "tran_amount"))
    totals = (rows.where(F.col("product_id_raw").isNotNull())
              .groupBy("product_id_raw")
              .agg(money_sum(F.col("tran_amount")).alias("total_sales"),
                   F.count(F.lit(1)).alias("sales"))
              .where(F.col("total_sales").isNotNull()))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("product_id_raw").asc()).limit(k)
    w = Window.orderBy(F.col("total_sales").desc(), F.col("product_id_raw").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "product_id_raw", "total_sales", "sales")


def user_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived user ids that come from more than one user name."""
    flat = ingest.flat_transactions(topic(spark, tables_dir))
    rows = once(enrich.derive_ids_and_amount(flat).select(*TXN_KEY, "user_id", "username"))
    per_name = (rows.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "username").agg(F.count(F.lit(1)).alias("n")))
    return (per_name.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("usernames"), F.sum("n").cast("bigint").alias("transactions"))
            .where(F.col("usernames") >= 2))


def nationality_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationality texts that differ only in case or surrounding white space."""
    return variants.text_variants(detail(spark, tables_dir, ["nationality"]), "nationality")


def card_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen card-type texts that differ only in case or surrounding white space."""
    return variants.text_variants(detail(spark, tables_dir, ["tran_card_type"]), "tran_card_type")


def card_type_sales_by_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per card type with case and outer white space ignored, beside the exact texts'."""
    rows = detail(spark, tables_dir, ["tran_card_type", "tran_amount"])
    return variants.sales_by_norm(rows, "tran_card_type", "tran_amount")


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored on how recently, how often and for how much they buy."""
    flat = ingest.flat_transactions(topic(spark, tables_dir), [*RECORD_KEY, "timestamp"])
    return customers.value_scores(flat.select(
        *TXN_KEY, "username", "timestamp",
        scalars.scale_amount(F.col("tran_amount")).alias("tran_amount")).distinct())


def customer_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer's contact details and address, with its time span."""
    flat = ingest.flat_transactions(topic(spark, tables_dir), [*RECORD_KEY, "timestamp"])
    return customers.profile_history(
        flat.select(*TXN_KEY, "timestamp", "username", *customers.PROFILE).distinct())


# Reference SQL (DuckDB) for the transaction aggregates, over the landed topic
# registered as view ``txn_messages``.  It re-derives the transaction rows
# without Spark: it reads each payload as JSON, keeps a field only when its
# JSON type fits the fixed schema (a mistyped field is null, the rest of the
# message stays), explodes ``results`` with positions and applies the keyed
# draws.  Invalid UTF-8 bytes are replaced before reading.


def _sql_str(x: str) -> str:
    return (f"CASE json_type({x}) WHEN 'VARCHAR' THEN {x} ->> '$' WHEN 'NULL' THEN NULL "
            f"ELSE CAST({x} AS VARCHAR) END")


def _sql_int(x: str) -> str:
    return f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({x} ->> '$' AS INTEGER) END"


def _sql_dbl(x: str) -> str:
    return (f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST({x} ->> '$' AS DOUBLE) END")


def _sql_obj(x: str) -> str:
    return f"CASE WHEN json_type({x}) = 'OBJECT' THEN {x} END"


def _sql_draw(tag: str) -> str:
    return ("(('0x' || substr(md5(concat_ws('|', '" + tag + "', topic || ':' || \"partition\" "
            "|| ':' || \"offset\", pos)), 1, 8))::BIGINT / 4294967296.0)")


TRANSACTIONS_SQL = f"""
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM txn_messages
), txt AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL THEN decode(value, 'replace') END AS s
  FROM rec
), msg AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(s) AND json_type(CAST(s AS JSON)) = 'OBJECT' THEN CAST(s AS JSON) END AS j
  FROM txt
), fields AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_type(j -> 'results') = 'ARRAY' THEN j -> 'results' END AS results,
         {_sql_str("j -> 'nationality'")} AS nationality,
         {_sql_obj("j -> 'tran_detail'")} AS td
  FROM msg
), exploded AS (
  SELECT topic, "partition", "offset", "timestamp", nationality, td,
         CAST(pos AS INTEGER) AS pos,
         json_extract(results, '$[' || pos || ']') AS elem
  FROM fields, LATERAL (SELECT unnest(range(CAST(json_array_length(results) AS BIGINT))) AS pos)
  WHERE results IS NOT NULL
), flat AS (
  SELECT topic, "partition", "offset", "timestamp", pos, nationality,
         {_sql_str("(" + _sql_obj("elem -> 'user'") + ") -> 'username'")} AS username,
         {_sql_int("(" + _sql_obj("elem -> 'user'") + ") -> 'registered'")} AS registered,
         CASE WHEN json_type(td -> 'tran_card_type') = 'ARRAY'
              THEN CAST(td -> 'tran_card_type' AS VARCHAR[]) END AS cards,
         {_sql_str("td -> 'product_id'")} AS product_id,
         {_sql_dbl("td -> 'tran_amount'")} AS amount
  FROM exploded
), txn AS (
  SELECT topic, "partition", "offset", "timestamp", pos, nationality, username,
         product_id AS product_id_raw, amount AS amount_raw,
         username || CAST(round({_sql_draw("user")} * 1000) AS INTEGER) AS user_id,
         CASE WHEN len(cards) > 0
              THEN cards[1 + CAST(floor({_sql_draw("card")} * len(cards)) AS INTEGER)] END
           AS tran_card_type,
         product_id || CAST(round({_sql_draw("product")} * 100) AS INTEGER) AS product_id,
         round({_sql_draw("amount")} * amount, 2) AS tran_amount,
         CAST(year(make_timestamp(CAST(registered AS BIGINT) * 1000000)) AS INTEGER) AS tran_year
  FROM flat
)
"""

COUNT_BY_YEAR_SQL = TRANSACTIONS_SQL + """
SELECT tran_year, CAST(count(tran_amount) AS BIGINT) AS tran_year_count FROM txn GROUP BY tran_year
"""

COUNT_BY_COUNTRY_SQL = TRANSACTIONS_SQL + """
SELECT nationality, CAST(count(nationality) AS BIGINT) AS tran_country_count
FROM txn GROUP BY nationality
"""

COUNT_BY_CARD_TYPE_SQL = TRANSACTIONS_SQL + """
SELECT tran_card_type, CAST(count(tran_card_type) AS BIGINT) AS tran_card_type_count
FROM txn GROUP BY tran_card_type
"""

SALES_BY_CARD_TYPE_SQL = TRANSACTIONS_SQL + """
SELECT tran_card_type,
       CAST(sum(CAST(tran_amount AS DECIMAL(28, 2))) AS DOUBLE) AS tran_card_type_total_sales
FROM txn GROUP BY tran_card_type
"""

SALES_BY_YEAR_COUNTRY_SQL = TRANSACTIONS_SQL + """
SELECT tran_year, nationality,
       CAST(sum(CAST(tran_amount AS DECIMAL(28, 2))) AS DOUBLE) AS tran_year_country_total_sales
FROM txn GROUP BY tran_year, nationality
"""

TOP_PRODUCTS_BY_SALES_SQL = TRANSACTIONS_SQL + """
, totals AS (
  SELECT product_id_raw, CAST(sum(CAST(tran_amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_sales,
         CAST(count(*) AS BIGINT) AS sales
  FROM txn WHERE product_id_raw IS NOT NULL GROUP BY product_id_raw
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id_raw) AS INTEGER) AS rank,
       product_id_raw, total_sales, sales
FROM totals WHERE total_sales IS NOT NULL
ORDER BY total_sales DESC, product_id_raw LIMIT 20
"""

USER_ID_COLLISIONS_SQL = TRANSACTIONS_SQL + """
SELECT user_id, CAST(count(DISTINCT username) AS BIGINT) AS usernames,
       CAST(count(*) AS BIGINT) AS transactions
FROM txn WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT username) >= 2
"""

CARD_TYPE_SALES_BY_NORM_SQL = TRANSACTIONS_SQL + r"""
, typed AS (
  SELECT upper(regexp_replace(tran_card_type, '^\s+|\s+$', '', 'g')) AS norm, tran_card_type,
         CAST(tran_amount AS DECIMAL(28, 2)) AS amount
  FROM txn
), norms AS (
  SELECT norm, count(*) AS n, sum(amount) AS total FROM typed GROUP BY norm
)
SELECT t.norm, t.tran_card_type, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(t.amount) AS DOUBLE) AS total_sales,
       CAST(any_value(n.n) AS BIGINT) AS norm_transactions,
       CAST(any_value(n.total) AS DOUBLE) AS norm_total_sales
FROM typed t JOIN norms n ON t.norm IS NOT DISTINCT FROM n.norm
GROUP BY t.norm, t.tran_card_type
"""

CUSTOMER_VALUE_SCORES_SQL = TRANSACTIONS_SQL + """
, customers AS (
  SELECT username, max("timestamp") AS last_seen, count(*) AS sales,
         sum(CAST(tran_amount AS DECIMAL(28, 2))) AS total
  FROM txn WHERE username IS NOT NULL GROUP BY username
)
SELECT username, CAST(last_seen AS TIMESTAMP) AS last_seen, CAST(sales AS BIGINT) AS sales,
       CAST(total AS DOUBLE) AS total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_seen) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)
         AS monetary
FROM customers
"""
