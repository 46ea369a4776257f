"""Reading keyed stores back: right rows, and tasks that stay small as a store grows."""

import re

import pytest
from pyspark.sql import functions as F

from cardflow.plans import streams
from cardflow.schema import DETAIL_COLUMNS, TXN_KEY
from cardflow.streaming import stores

KEYS = 400


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_TASK", 20)


def tasks_by_key(df):
    """The numbers of tasks that the plan's shuffles by transaction deal rows to."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(topic[^)]*, (\d+)\)", plan)}


def detail_rows(spark, batches):
    """Made-up detail rows: every transaction once per batch, its amount the batch's number."""
    row = [F.lit(None).cast(streams.DETAIL_ROW_SCHEMA[c].dataType).alias(c) for c in DETAIL_COLUMNS[:-1]]
    part = (F.col("id") % 4).cast("int")
    return spark.range(KEYS * batches).select(
        part.cast("string").alias("topic"), part.alias("partition"), (F.col("id") % KEYS).alias("offset"),
        part.alias("pos"), *row, F.floor(F.col("id") / KEYS).cast("double").alias(DETAIL_COLUMNS[-1]),
        F.floor(F.col("id") / KEYS).alias("batch_id"))


def test_newest_rows_are_found_in_tasks_of_limited_size(spark, small_tasks):
    newest = stores.upserted(detail_rows(spark, 2), TXN_KEY)
    got = newest.select("offset", DETAIL_COLUMNS[-1], F.spark_partition_id().alias("task")).collect()
    assert sorted((r[0], r[1]) for r in got) == [(k, 1.0) for k in range(KEYS)]
    tasks = [r["task"] for r in got]
    assert max(map(tasks.count, set(tasks))) < 30


def test_archive_and_detail_rows_are_compared_in_tasks_of_limited_size(spark, small_tasks):
    stored = stores.upserted(detail_rows(spark, 2), TXN_KEY)
    archived = detail_rows(spark, 2).where("batch_id = 1 and offset > 2").drop("batch_id")
    years = spark.createDataFrame([], "tran_year int, tran_year_count long, batch_id long")
    checks = streams.agreement(archived, stored, years, years.drop("batch_id"))
    assert tasks_by_key(checks) == {2 * KEYS // 20}
    assert {r["check"]: r["mismatches"] for r in checks.collect()}["archive_vs_detail_rows"] == 3
