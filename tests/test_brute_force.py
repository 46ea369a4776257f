"""Queries without reference SQL, checked against plain-Python computations at sf0.01."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from cardflow.operators import records
from cardflow.plans import analytics, transactions
from cardflow.plans.stages import detail_rows, once, topic
from cardflow.schema import RECORD_KEY, TOPIC_SCHEMA


def money(values):
    vals = [Decimal(str(v)) for v in values if v is not None]
    return float(sum(vals)) if vals else None


def test_one_pass_equals_each_aggregate(spark, sf001):
    tagged = transactions.all_aggregates_one_pass(spark, sf001).collect()
    by_agg = defaultdict(set)
    for r in tagged:
        by_agg[r["aggregate"]].add((r["tran_year"], r["nationality"], r["tran_card_type"], r["measure"]))
    own = {
        "year_count": {(r[0], None, None, float(r[1])) for r in transactions.count_by_year(spark, sf001).collect()},
        "country_count": {(None, r[0], None, float(r[1])) for r in transactions.count_by_country(spark, sf001).collect()},
        "card_count": {(None, None, r[0], float(r[1])) for r in transactions.count_by_card_type(spark, sf001).collect()},
        "card_sales": {(None, None, r[0], r[1]) for r in transactions.sales_by_card_type(spark, sf001).collect()},
        "year_country_sales": {(r[0], r[1], None, r[2]) for r in transactions.sales_by_year_country(spark, sf001).collect()},
    }
    assert dict(by_agg) == own


def test_sales_by_username(spark, sf001):
    rows = transactions.derive_ids_and_amount(spark, sf001).select("username", "tran_amount").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["username"]].append(r["tran_amount"])
    expected = {u: (len(v), sum(a is not None for a in v), money(v)) for u, v in groups.items()}
    got = {r["username"]: (r["sales"], r["amount_rows"], r["total_sales"])
           for r in transactions.sales_by_username(spark, sf001).collect()}
    assert got == expected


def test_minute_and_sliding_windows(spark, sf001):
    keep = [*RECORD_KEY, "timestamp"]
    rows = once(detail_rows(topic(spark, sf001), keep).select(
        *keep, "pos", "nationality", "tran_amount")).collect()
    minute = defaultdict(list)
    sliding = defaultdict(list)
    for r in rows:
        ts = r["timestamp"]
        start = ts.replace(second=0, microsecond=0)
        minute[start].append(r["tran_amount"])
        five = start - timedelta(minutes=start.minute % 5)
        for w in (five, five - timedelta(minutes=5)):
            sliding[(w, r["nationality"])].append(r["tran_amount"])
    got = {r["window_start"]: (r["transactions"], r["amount_rows"], r["total_sales"])
           for r in analytics.sales_per_minute_window(spark, sf001).collect()}
    assert got == {k: (len(v), sum(a is not None for a in v), money(v)) for k, v in minute.items()}
    got = {(r["window_start"], r["nationality"]): (r["transactions"], r["total_sales"])
           for r in analytics.sliding_sales_by_country(spark, sf001).collect()}
    assert got == {k: (len(v), money(v)) for k, v in sliding.items()}


def test_schema_drift_on_built_message(spark):
    # A made-up message for the test: a wrongly cased key, an extra key, a partial user.
    payload = (b'{"results":[{"user":{"username":"a","extra":1}}],"Nationality":"IE","seed":"s",'
               b'"version":"v","tran_detail":{"product_id":"P","x":2}}')
    ts = datetime(2026, 10, 3, 12, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([("t", 0, 1, None, payload, ts, 0),
                                ("t", 0, 2, None, b'{"results":[', ts, 0)], TOPIC_SCHEMA)
    found = {(r["level"], r["name"], r["kind"]): r["records"]
             for r in records.schema_drift(df).collect()}
    assert found[("top", "Nationality", "unknown")] == 1
    assert found[("top", "nationality", "missing")] == 1
    assert found[("tran_detail", "tran_detail.x", "unknown")] == 1
    assert found[("tran_detail", "tran_detail.tran_amount", "missing")] == 1
    assert found[("user", "user.extra", "unknown")] == 1
    assert found[("user", "user.email", "missing")] == 1
    assert ("user", "user.username", "missing") not in found
    assert all(v == 1 for v in found.values())


def test_narrowed_parse_equals_full_parse(spark, data_root):
    import os
    from cardflow.operators import aggregates, enrich, ingest
    from cardflow.plans.stages import once
    for folder in ["sf0.01", "odd"]:
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        full = enrich.project_detail_rows(enrich.enrich_transactions(
            ingest.flat_transactions(topic(spark, path))))
        rows = once(full.select(*RECORD_KEY, "pos", "tran_year", "nationality", "tran_amount"))
        assert {tuple(r) for r in transactions.sales_by_year_country(spark, path).collect()} == \
            {tuple(r) for r in aggregates.sales_by_year_country(rows).collect()}
        assert {tuple(r) for r in transactions.count_by_country(spark, path).collect()} == \
            {tuple(r) for r in aggregates.count_by_country(rows).collect()}
