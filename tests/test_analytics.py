"""Approximate and streaming-only jobs, checked against exact computations."""

import math

from pyspark.sql import functions as F

from cardflow.plans import analytics, streams, transactions


def test_distinct_users_within_bounds(spark, sf001):
    flat = transactions.flatten_users(spark, sf001)
    exact = {r[0]: r[1] for r in flat.groupBy("nationality").agg(
        F.countDistinct("username")).collect()}
    est = {r[0]: r[1] for r in analytics.approx_distinct_users_by_country(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_percentiles_within_rank_bounds(spark, sf001):
    rows = transactions.enrich_transactions(spark, sf001).where("tran_amount IS NOT NULL")
    amounts = {}
    for r in rows.select("tran_card_type", "tran_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_amount_percentiles_by_card_type(spark, sf001).collect():
        values = sorted(amounts[r["tran_card_type"]])
        n = len(values)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_exact(spark, sf001):
    ids = transactions.derive_ids_and_amount(spark, sf001).where("product_id_raw IS NOT NULL")
    n = ids.count()
    counts = {r[0]: r[1] for r in ids.groupBy("product_id_raw").count().collect()}
    got = {r[0]: r[1] for r in analytics.heavy_hitter_products(spark, sf001).collect()}
    assert got == {k: c for k, c in counts.items() if c > 0.01 * n}


def test_sample_is_stable_and_about_one_percent(spark, sf001):
    a = {tuple(r) for r in transactions.sampled_transaction_audit(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in transactions.sampled_transaction_audit(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    total = transactions.enrich_transactions(spark, sf001).count()
    assert a == b and 0 < len(a) < 0.03 * total


def test_watermarked_windows_never_exceed_all_records(spark, sf001):
    final = {r["window_start"]: r["transactions"]
             for r in streams.windowed_counts_with_watermark(spark, sf001).collect()}
    every = {r["window_start"]: r["transactions"]
             for r in analytics.sales_per_minute_window(spark, sf001).collect()}
    assert final and all(final[w] <= every[w] for w in final)
    assert sum(final.values()) >= 0.9 * sum(every.values())


def test_every_streamed_transaction_is_scored(spark, sf001):
    scored = streams.fraud_score_stream(spark, sf001)
    assert scored.count() == transactions.enrich_transactions(spark, sf001).count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.where(F.col("high_risk") != (F.col("score") >= 0.5)).count() == 0
