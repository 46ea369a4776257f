"""Streaming jobs over a replay of the sf0.01 topic agree with the batch jobs."""

from pyspark.sql import functions as F

from cardflow.plans import analytics, streams, transactions


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_stream_totals_equal_batch(spark, sf001):
    assert as_set(streams.year_count_changelog_stream(spark, sf001)) == \
        as_set(transactions.count_by_year(spark, sf001))
    assert as_set(streams.restart_from_checkpoint(spark, sf001)) == \
        as_set(transactions.count_by_year(spark, sf001))


def test_archive_and_detail_hold_every_transaction_once(spark, sf001):
    batch = transactions.enrich_transactions(spark, sf001)
    archived = streams.archive_transactions_stream(spark, sf001)
    assert archived.count() == batch.count()
    assert archived.subtract(batch.select(*archived.columns)).count() == 0
    checks = {r["check"]: r["mismatches"] for r in streams.sink_agreement_check(spark, sf001).collect()}
    assert checks == {"archive_vs_detail_rows": 0, "detail_vs_year_count": 0,
                      "changelog_latest_vs_final": 0}


def test_replayed_batches_are_stored_once(spark, sf001):
    stores = {r["store"]: (r["row_count"], r["distinct_keys"])
              for r in streams.replay_batch_idempotent(spark, sf001).collect()}
    assert all(n == k for n, k in stores.values())
    assert stores["detail"][0] == transactions.enrich_transactions(spark, sf001).count()


def test_fan_out_counts_every_transaction(spark, sf001):
    total = transactions.enrich_transactions(spark, sf001).count()
    rows = streams.all_queries_fan_out(spark, sf001).collect()
    assert len(rows) == 7
    assert all(r["succeeded"] and r["rows_processed"] == total for r in rows)


def test_serving_after_each_batch_equals_counts(spark, sf001):
    served = streams.serve_after_each_batch(spark, sf001)
    years = {(r["tran_year"], r["value"]) for r in served.where("panel = 'year'").collect()}
    assert years == as_set(transactions.count_by_year(spark, sf001))
    countries = {(r["nationality"], r["value"]) for r in served.where("panel = 'country'").collect()}
    assert countries == as_set(transactions.count_by_country(spark, sf001))
    assert len({r["as_of_batch_id"] for r in served.collect()}) == 1


def test_stream_changelog_served_latest_equals_counts(spark, sf001):
    assert as_set(analytics.year_series_latest_from_stream_changelog(spark, sf001)) == \
        as_set(transactions.count_by_year(spark, sf001))


def test_parse_quality_per_batch_adds_up(spark, sf001):
    per_batch = streams.archive_parse_quality(spark, sf001)
    totals = per_batch.groupBy().sum().first().asDict()
    kinds = {r["kind"]: r["count"]
             for r in transactions.parse_messages(spark, sf001).groupBy("kind").count().collect()}
    for kind, n in kinds.items():
        assert totals[f"sum({kind})"] == n
    assert per_batch.count() >= 2


def test_dedup_keeps_first_delivery(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from cardflow.plans.stages import topic
    got = {tuple(r) for r in streams.dedup_transactions_stream(spark, sf001).collect()}
    recs = topic(spark, sf001).dropDuplicates(["topic", "partition", "offset"]).where(
        "value IS NOT NULL")
    w = Window.partitionBy("key", "value").orderBy("partition", "offset")
    firsts = recs.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "topic", "partition", "offset")
    expected = (transactions.project_detail_rows(spark, sf001)
                .join(firsts, ["topic", "partition", "offset"], "left_semi")
                .select("topic", "partition", "offset", "pos", "tran_year", "tran_amount"))
    assert got == {tuple(r) for r in expected.collect()}


def test_source_stream_round_trip(spark, sf001):
    from cardflow.plans.stages import topic
    landed = streams.source_stream(spark, sf001)
    distinct = topic(spark, sf001).dropDuplicates(["topic", "partition", "offset"])
    assert landed.count() == distinct.count()
    assert landed.exceptAll(distinct).count() == 0


def test_state_partitions_do_not_change_totals(spark, sf001):
    from cardflow.streaming import jobs
    run, stream = streams.replay(spark, sf001, "state_partitions")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = jobs.start_changelog(jobs.detail(jobs.transactions(stream)), streams.SPECS["year"],
                             f"{run}/log", f"{run}/chk", jobs.AVAILABLE_NOW, state_partitions=2)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = streams.final_count_state(spark, f"{run}/chk", ["tran_year"], "tran_year_count")
    assert {r["partition_id"] for r in spark.read.format("statestore").load(f"{run}/chk")
            .select("partition_id").distinct().collect()} <= {0, 1}
    assert as_set(state) == as_set(transactions.count_by_year(spark, sf001))


def test_one_failing_query_stops_the_others(spark, sf001):
    from cardflow.streaming import jobs
    run, stream = streams.replay(spark, sf001, "fan_out_failure")
    details = jobs.detail(jobs.transactions(stream))
    steady = jobs.start_changelog(details, streams.SPECS["year"], f"{run}/year", f"{run}/chk/year",
                                  "1 second", "steady")

    def broken(df, batch_id):
        raise RuntimeError("store unavailable")

    failing = (details.writeStream.option("checkpointLocation", f"{run}/chk/broken")
               .queryName("broken").foreachBatch(broken).start())
    outcome = jobs.await_all(spark, [steady, failing])
    assert outcome == {"steady": True, "broken": False}
    assert not steady.isActive and not failing.isActive


def test_restart_continues_batch_ids(spark, sf001):
    from cardflow.session import new_run_dir
    from cardflow.plans.stages import topic
    from cardflow.sources.topic_stream import offset_slices, publish_slices, replay_stream
    from cardflow.streaming import jobs
    from cardflow.streaming.stores import read_store
    run = new_run_dir(spark, "restart_ids")
    records = topic(spark, sf001)
    slices = offset_slices(records, 4)
    for first in (0, 2):
        files = publish_slices(records, slices[first:first + 2], f"{run}/landing", first)
        q = jobs.start_changelog(jobs.detail(jobs.transactions(replay_stream(spark, f"{run}/landing", files))),
                                 streams.SPECS["year"], f"{run}/log", f"{run}/chk", jobs.AVAILABLE_NOW)
        q.awaitTermination()
    log = read_store(spark, f"{run}/log", streams._output_schema(streams.SPECS["year"]))
    ids = sorted({r["batch_id"] for r in log.select("batch_id").collect()})
    assert ids == list(range(len(ids))) and len(ids) >= 2
    # Running counts never go down from one batch to the next: no reset after the restart.
    rows = sorted(((r["tran_year"] is None, r["tran_year"] or 0), r["batch_id"], r["tran_year_count"])
                  for r in log.collect())
    for (key_a, _, count_a), (key_b, _, count_b) in zip(rows, rows[1:]):
        assert key_a != key_b or count_b >= count_a


def test_slices_grow_with_the_topic_and_hold_each_record_once(spark, sf001):
    from cardflow.plans.stages import topic
    from cardflow.schema import RECORD_KEY
    from cardflow.session import new_run_dir
    from cardflow.sources.topic_stream import offset_slices, publish_slices
    records = topic(spark, sf001)
    slices = offset_slices(records, 2, records_per_slice=300)
    assert len(slices) == -(-records.count() // 300) > 2
    landing = new_run_dir(spark, "slices")
    publish_slices(records, slices, landing)
    landed = spark.read.option("recursiveFileLookup", "true").parquet(landing).select(*RECORD_KEY)
    expected = records.select(*RECORD_KEY).distinct()
    assert landed.count() == expected.count()
    assert expected.exceptAll(landed).isEmpty()


def test_every_file_of_a_slice_is_sorted_by_its_own_task(spark, sf001, monkeypatch):
    from cardflow.plans.stages import topic
    from cardflow.schema import RECORD_KEY
    from cardflow.session import new_run_dir
    from cardflow.sources import topic_stream
    monkeypatch.setattr(topic_stream, "RECORDS_PER_FILE", 40)
    records = topic(spark, sf001)
    slices = topic_stream.offset_slices(records, 4)
    landing = new_run_dir(spark, "files")
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "128m")  # Small files are read, and copied, one by one.
    try:
        most = topic_stream.publish_slices(records, slices, landing)
    finally:
        spark.conf.set(key, before)
    # More files than the session has shuffle partitions, and none with a multiple of its share.
    assert most == slices[0].files == -(-records.count() // (4 * 40)) > 8
    landed = spark.read.option("recursiveFileLookup", "true").parquet(landing)
    sizes = [r["count"] for r in landed.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 2 * 40
    assert sum(sizes) == records.select(*RECORD_KEY).distinct().count()


def test_application_stores_agree(spark, sf001):
    got = {r["sink"]: (r["keys"], r["total"])
           for r in streams.live_topic_to_stores(spark, sf001).collect()}
    rows = transactions.project_detail_rows(spark, sf001).toPandas()
    sales = round(float(rows["tran_amount"].sum()), 2)
    pairs = rows[["tran_year", "nationality"]].drop_duplicates()
    for sink in ("archive", "detail"):
        assert got[sink] == (len(rows), sales)
    assert got["year_changelog"] == (rows["tran_year"].nunique(dropna=False),
                                     rows["tran_amount"].notna().sum())
    assert got["country_changelog"] == (rows["nationality"].nunique(dropna=False),
                                        rows["nationality"].notna().sum())
    assert got["console"] == (len(pairs), sales)


def test_stream_equals_batch_on_odd_tables(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        return
    assert as_set(streams.year_count_changelog_stream(spark, odd)) == \
        as_set(transactions.count_by_year(spark, odd))


def test_rocksdb_state_store(spark, sf001):
    from cardflow.session import CLUSTER_SETTINGS
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        assert as_set(streams.restart_from_checkpoint(spark, sf001)) == \
            as_set(transactions.count_by_year(spark, sf001))
    finally:
        spark.conf.set(key, before)


def test_all_aggregates_stream_equals_one_pass(spark, sf001):
    assert as_set(streams.all_aggregates_stream(spark, sf001)) == \
        as_set(transactions.all_aggregates_one_pass(spark, sf001))


def test_totals_do_not_depend_on_batching(spark, sf001):
    from cardflow.streaming import jobs
    results = []
    for slices in (2, 6):
        run, stream = streams.replay(spark, sf001, f"batching_{slices}", slices=slices)
        q = jobs.start_changelog(jobs.detail(jobs.transactions(stream)), streams.SPECS["country"],
                                 f"{run}/log", f"{run}/chk", jobs.AVAILABLE_NOW)
        q.awaitTermination()
        assert len(q.recentProgress) >= 2
        results.append(as_set(streams.final_totals(spark, f"{run}/log", streams.SPECS["country"])))
    assert results[0] == results[1] == as_set(transactions.count_by_country(spark, sf001))


def test_update_mode_changelog_per_batch(spark, tmp_path):
    import time as _time
    from cardflow.operators import changelog as changelog_ops
    from cardflow.schema import TOPIC_SCHEMA
    from cardflow.sources.topic_stream import replay_stream
    from cardflow.streaming import jobs
    from cardflow.streaming.stores import read_store

    def message(offset, registered):
        # A made-up one-user message for the test.
        payload = ('{"results":[{"user":{"username":"u","registered":%d}}],"nationality":"IE",'
                   '"tran_detail":{"tran_card_type":["Visa"],"product_id":"P","tran_amount":10.0}}'
                   % registered)
        return ("t", 0, offset, None, payload.encode(), None, 0)

    y2014, y2015 = 1420070399, 1420070400
    batches = [[y2014, y2014, y2015], [y2014], [y2014, y2015]]
    landing = str(tmp_path / "landing")
    offset = 0
    for k, years in enumerate(batches):
        rows = []
        for reg in years:
            rows.append(message(offset, reg))
            offset += 1
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{k}")
        _time.sleep(1.1)
    q = jobs.start_changelog(jobs.detail(jobs.transactions(replay_stream(spark, landing, 1))),
                             streams.SPECS["year"], str(tmp_path / "log"), str(tmp_path / "chk"),
                             jobs.AVAILABLE_NOW)
    q.awaitTermination()
    log = read_store(spark, str(tmp_path / "log"), streams._output_schema(streams.SPECS["year"]))
    got = sorted((r["batch_id"], r["tran_year"], r["tran_year_count"]) for r in log.collect())
    assert got == [(0, 2014, 2), (0, 2015, 1), (1, 2014, 3), (2, 2014, 4), (2, 2015, 2)]
    latest = {r[0]: r[1] for r in changelog_ops.latest_batch_per_key(
        log, ["tran_year"], "tran_year_count").collect()}
    assert latest == {2014: 4, 2015: 2}
    summed = {r[0]: r[1] for r in changelog_ops.sum_recent(
        log, "tran_year", "tran_year_count", 100, [F.col("batch_id").desc()]).collect()}
    assert summed == {2014: 9, 2015: 3}
