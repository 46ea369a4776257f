"""Dashboard serving tables and changelog audits over the stored changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import changelog
from cardflow.plans.stages import table
from cardflow.schema import COUNTRY_DOC_SCHEMA, YEAR_DOC_SCHEMA
from cardflow.session import new_run_dir
from cardflow.sources.document_store import CollectionReader
from cardflow.sources.tables import table_path

YEAR_DOCS = "year_count_docs"
COUNTRY_DOCS = "country_count_docs"


def _year_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, YEAR_DOCS)


def _country_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, COUNTRY_DOCS)


def changelog_store_scan(spark: SparkSession, tables_dir: str, read: CollectionReader | None = None,
                         year_collection: str = YEAR_DOCS,
                         country_collection: str = COUNTRY_DOCS) -> DataFrame:
    """Both running-count changelogs as one typed table, every document included.

    ``read`` reads a collection with the types it is given, for example
    ``sources.document_store.mongodb_collection_reader(...)``; without one, the
    collections are landed tables.
    """
    if read is None:
        def read(name, schema):
            return spark.read.schema(schema).parquet(table_path(tables_dir, name))
    years = read(year_collection, YEAR_DOC_SCHEMA)
    countries = read(country_collection, COUNTRY_DOC_SCHEMA)
    return changelog.typed_changelog(years, "year", "tran_year_count").unionByName(
        changelog.typed_changelog(countries, "country", "tran_country_count"))


def year_series_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales counts: each year's newest cumulative count."""
    return changelog.latest_per_key(_year_docs(spark, tables_dir), ["tran_year"], "tran_year_count")


def country_table_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country sales counts: each country text's newest cumulative count."""
    return changelog.latest_per_key(
        _country_docs(spark, tables_dir), ["nationality"], "tran_country_count")


def year_series_sum_recent(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The summed yearly figure: running counts added up over the newest n documents (overstated)."""
    return changelog.sum_recent(_year_docs(spark, tables_dir), "tran_year", "tran_year_count", n)


def country_table_sum_recent(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The summed country figure: running counts added up over the newest n documents (overstated)."""
    return changelog.sum_recent(
        _country_docs(spark, tables_dir), "nationality", "tran_country_count", n)


def recent_changelog_docs(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n newest documents of the yearly changelog."""
    return changelog.recent_documents(_year_docs(spark, tables_dir), n)


def changelog_writer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per writer process of the yearly changelog; more than one means restarts."""
    return changelog.writer_runs(_year_docs(spark, tables_dir))


def changelog_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents a replayed micro-batch wrote twice."""
    return changelog.replay_duplicates(_year_docs(spark, tables_dir))


def changelog_true_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals that add each writer run's final count."""
    return changelog.true_totals(_year_docs(spark, tables_dir))


def dashboard_tables(year_docs: DataFrame, country_docs: DataFrame) -> DataFrame:
    """Both dashboard panels in latest mode, stamped with the newest document id used."""
    years = changelog.latest_per_key(year_docs, ["tran_year"], "tran_year_count").select(
        F.lit("year").alias("panel"), "tran_year",
        F.lit(None).cast("string").alias("nationality"),
        F.col("tran_year_count").alias("value"))
    countries = changelog.latest_per_key(
        country_docs, ["nationality"], "tran_country_count").select(
        F.lit("country").alias("panel"), F.lit(None).cast("int").alias("tran_year"),
        "nationality", F.col("tran_country_count").alias("value"))
    # One row: the greatest id over both changelogs (a global aggregate).
    as_of = (year_docs.select("_id").unionByName(country_docs.select("_id"))
             .agg(F.max("_id").alias("as_of_id")))
    return years.unionByName(countries).crossJoin(F.broadcast(as_of))


def dashboard_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both dashboard tables from the stored changelogs, written in one job.

    The two panels are written together, partitioned by panel, under
    ``out_dir`` (a fresh folder by default) and returned as read back.
    """
    out_dir = f"{new_run_dir(spark, 'dashboard_snapshot')}/serving" if out_dir is None else out_dir
    tables = dashboard_tables(_year_docs(spark, tables_dir), _country_docs(spark, tables_dir))
    columns = tables.columns
    tables.write.mode("errorifexists").partitionBy("panel").parquet(out_dir)
    schema = "panel string, tran_year int, nationality string, value bigint, as_of_id string"
    return spark.read.schema(schema).parquet(out_dir).select(*columns)


# Reference SQL (DuckDB) over the changelog tables registered under their names.

YEAR_SERIES_LATEST_SQL = """
SELECT tran_year, arg_max(tran_year_count, _id) AS tran_year_count
FROM year_count_docs GROUP BY tran_year
"""

COUNTRY_TABLE_LATEST_SQL = """
SELECT nationality, arg_max(tran_country_count, _id) AS tran_country_count
FROM country_count_docs GROUP BY nationality
"""

YEAR_SERIES_SUM_RECENT_SQL = """
WITH recent AS (SELECT * FROM year_count_docs ORDER BY _id DESC LIMIT 100)
SELECT tran_year, CAST(sum(tran_year_count) AS BIGINT) AS tran_year_count
FROM recent WHERE tran_year IS NOT NULL GROUP BY tran_year
"""

COUNTRY_TABLE_SUM_RECENT_SQL = """
WITH recent AS (SELECT * FROM country_count_docs ORDER BY _id DESC LIMIT 100)
SELECT nationality, CAST(sum(tran_country_count) AS BIGINT) AS tran_country_count
FROM recent WHERE nationality IS NOT NULL GROUP BY nationality
"""

RECENT_CHANGELOG_DOCS_SQL = """
SELECT _id, tran_year, tran_year_count FROM year_count_docs ORDER BY _id DESC LIMIT 100
"""

CHANGELOG_WRITER_RUNS_SQL = """
WITH d AS (
  SELECT substr(_id, 9, 10) AS writer,
         CAST(make_timestamp(('0x' || substr(_id, 1, 8))::BIGINT * 1000000) AS TIMESTAMP) AS created,
         tran_year, tran_year_count
  FROM year_count_docs
)
SELECT writer, min(created) AS first_seen, max(created) AS last_seen,
       CAST(count(*) AS BIGINT) AS docs,
       CAST(count(DISTINCT tran_year) + max(CASE WHEN tran_year IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS years,
       max(tran_year_count) AS max_count
FROM d GROUP BY writer
"""

CHANGELOG_REPLAY_DUPLICATES_SQL = """
SELECT substr(_id, 9, 10) AS writer, tran_year, tran_year_count,
       CAST(count(*) AS BIGINT) AS copies, min(_id) AS first_id, max(_id) AS last_id
FROM year_count_docs GROUP BY writer, tran_year, tran_year_count HAVING count(*) > 1
"""

CHANGELOG_TRUE_TOTALS_SQL = """
WITH per_writer AS (
  SELECT substr(_id, 9, 10) AS writer, tran_year, arg_max(tran_year_count, _id) AS final
  FROM year_count_docs GROUP BY writer, tran_year
)
SELECT tran_year, CAST(sum(final) AS BIGINT) AS tran_year_count, CAST(count(*) AS BIGINT) AS writers
FROM per_writer GROUP BY tran_year
"""

DASHBOARD_SNAPSHOT_SQL = """
WITH as_of AS (
  SELECT max(_id) AS as_of_id FROM (SELECT _id FROM year_count_docs
                                    UNION ALL SELECT _id FROM country_count_docs)
)
SELECT 'year' AS panel, tran_year, CAST(NULL AS VARCHAR) AS nationality,
       arg_max(tran_year_count, _id) AS value, (SELECT as_of_id FROM as_of) AS as_of_id
FROM year_count_docs GROUP BY tran_year
UNION ALL
SELECT 'country', CAST(NULL AS INTEGER), nationality,
       arg_max(tran_country_count, _id), (SELECT as_of_id FROM as_of)
FROM country_count_docs GROUP BY nationality
"""

CHANGELOG_COMPACTION_SQL = """
SELECT nationality, max(_id) AS _id, arg_max(tran_country_count, _id) AS tran_country_count
FROM country_count_docs GROUP BY nationality
"""

CHANGELOG_STORE_SCAN_SQL = """
SELECT 'year' AS changelog, _id, CAST(tran_year AS INTEGER) AS tran_year,
       CAST(NULL AS VARCHAR) AS nationality, CAST(tran_year_count AS BIGINT) AS value
FROM year_count_docs
UNION ALL
SELECT 'country', _id, NULL, nationality, CAST(tran_country_count AS BIGINT) FROM country_count_docs
"""
