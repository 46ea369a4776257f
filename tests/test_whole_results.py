"""Results stay whole where inputs are large, late or incomplete.  All rows are made up."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.operators import records
from cardflow.operators.aggregates import YEAR_COUNTRY_SALES
from cardflow.operators.identity import connected_components
from cardflow.plans.streams import run_dedup
from cardflow.schema import TOPIC_SCHEMA
from cardflow.session import new_run_dir
from cardflow.sources.topic_stream import replay_stream
from cardflow.streaming import jobs


def message(name, amount=1.0):
    return (f'{{"results":[{{"user":{{"username":"{name}","registered":1500000000}}}}],'
            f'"tran_detail":{{"tran_card_type":["Visa"],"tran_amount":{amount}}}}}').encode()


def topic_rows(spark, rows):
    """Rows of (partition, offset, value, day of October)."""
    return spark.createDataFrame(
        [("t", p, o, b"k", v, datetime(2026, 10, d, tzinfo=timezone.utc), 0) for p, o, v, d in rows],
        TOPIC_SCHEMA)


def test_no_amount_leaves_a_sum(spark):
    df = spark.createDataFrame([("a", 1e27), ("a", 5.0), ("b", 0.1), ("b", 0.2), ("c", None)],
                               "k string, x double")
    sums = dict(df.groupBy("k").agg(money_sum(F.col("x")).alias("s")).collect())
    assert sums == {"a": 1e27 + 5.0, "b": 0.3, "c": None}


def test_long_chain_is_one_component(spark):
    names = [f"n{i:03d}" for i in range(300)]
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    edges = spark.createDataFrame(list(zip(names[1:], names)), "src string, dst string")
    labels = dict(connected_components(nodes, edges).collect())
    assert labels == {n: "n000" for n in names} | {"alone": "alone"}


def test_drift_reports_fields_of_absent_parents(spark):
    two_users = (b'{"results":[{"user":{"username":"a"}},{"user":{"email":"b"}}],"tran_detail":{}}')
    df = topic_rows(spark, [(0, 1, b'{"seed":"s"}', 1), (0, 2, two_users, 1)])
    missing = {r["name"]: r["records"]
               for r in records.schema_drift(df).where("kind = 'missing'").collect()}
    assert missing["tran_detail.tran_amount"] == missing["user.phone"] == 2
    assert missing["user.email"] == missing["user.username"] == 1


def test_dedup_keeps_smallest_offset_across_batches_and_restarts(spark):
    run = new_run_dir(spark, "dedup_test")
    # The first copy to arrive isn't the first of the topic; one record is weeks late.
    topic_rows(spark, [(0, 9, message("a"), 20), (0, 5, message("b"), 20)]).coalesce(1).write.mode(
        "append").parquet(f"{run}/landing")
    first = run_dedup(spark, replay_stream(spark, f"{run}/landing", 1), run)
    assert {r["offset"] for r in first.collect()} == {5, 9}
    topic_rows(spark, [(0, 2, message("a"), 20), (0, 7, message("c"), 1)]).coalesce(1).write.mode(
        "append").parquet(f"{run}/landing")
    for _ in range(2):
        again = run_dedup(spark, replay_stream(spark, f"{run}/landing", 1), run)
        assert sorted(r["offset"] for r in again.collect()) == [2, 5, 7]


def test_console_prints_every_changed_row(spark, capsys):
    run = new_run_dir(spark, "console_test")
    spark.range(1500).select(F.lit(2017).alias("tran_year"), F.col("id").cast("string").alias("nationality"),
                             F.lit(1.0).alias("tran_amount")).coalesce(1).write.parquet(f"{run}/rows")
    rows = spark.readStream.schema("tran_year int, nationality string, tran_amount double").parquet(
        f"{run}/rows")
    batches = []
    jobs.start_console(rows, YEAR_COUNTRY_SALES, f"{run}/chk", lambda df, n: batches.append(df.count()),
                       jobs.AVAILABLE_NOW).awaitTermination()
    assert batches == [1500]
    assert sum(line.startswith("2017 | ") for line in capsys.readouterr().out.splitlines()) == 1500
