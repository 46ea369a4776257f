"""Customer jobs and their streams against plain computations over the same rows."""

import datetime
import json
import math
import os
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.operators import asof, audience, ingest, release, shifts, store_sync
from cardflow.plans import  streams, transactions
from cardflow.plans.stages import topic
from cardflow.schema import RECORD_KEY, TXN_KEY
from cardflow.session import new_run_dir
from cardflow.sources.tables import read_table
from cardflow.sources.topic_stream import offset_slices, publish_slices, replay_stream

LISTED = "loadtest.account@shop.example"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def timed_users(spark, tables):
    keep = [*RECORD_KEY, "timestamp"]
    return ingest.flat_transactions(topic(spark, tables), keep).dropDuplicates(TXN_KEY).collect()


def reviews_of(spark, tables):
    return read_table(spark, tables, "txn_reviews").distinct().collect()


def key_of(row):
    return row["topic"], row["partition"], row["offset"], row["pos"] or 0


def test_version_in_force_at_its_first_moment_and_across_ranges(spark):
    events = spark.sql("SELECT k, timestamp_seconds(t) AS at FROM VALUES ('a', 9), ('a', 10), ('a', 95), ('b', 5), "
                       "(NULL, 7), ('a', 500) AS v(k, t)")
    versions = spark.sql("SELECT k, n, timestamp_seconds(t) AS since FROM VALUES ('a', 1, 10), ('a', 2, 90), "
                         "('a', 3, 90), ('a', 4, 96), (NULL, 1, 1) AS v(k, n, t)")
    for seconds in (1, 10, 86400):
        found = asof.in_force_at(events, "at", versions, "since", "k", "n", seconds)
        assert rows_of(found.select("k", F.unix_seconds("at"), "found.n")) == sorted(
            [("a", 9, None), ("a", 10, 1), ("a", 95, 3), ("b", 5, None), (None, 7, None), ("a", 500, 4)], key=repr)


def first_day(day, period):
    return {"day": day, "week": day - datetime.timedelta(days=day.weekday()), "month": day.replace(day=1)}[period]


@pytest.mark.parametrize("people", [1, 60, 9000, 60000])
def test_estimates_stay_close_at_any_number(spark, people):
    rows = spark.range(2 * people).select((F.col("id") % people).cast("string").alias("username"),
                                          F.timestamp_seconds(1_790_000_000 + F.col("id") % 9).alias("timestamp"))
    for r in audience.customers_by_period(audience.daily_summaries(rows)).collect():
        assert r["transactions"] == 2 * people and abs(r["customers"] - people) <= people / 20


def test_summaries_merge_in_any_order(spark):
    rows = spark.range(3000).select(F.concat(F.lit("u"), F.col("id") % 700).alias("username"),
                                    F.timestamp_seconds(1_790_000_000 + F.col("id") * 997).alias("timestamp"))
    whole = audience.daily_summaries(rows)
    halves = [audience.daily_summaries(rows.where(F.crc32("username") % 2 == k)) for k in (1, 0)]
    assert rows_of(audience.customers_by_period(halves[0].unionAll(halves[1]))) == \
        rows_of(audience.customers_by_period(whole))


def plain_runs(series):
    """All divisions into runs of seven days and more, with exact costs."""
    days = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2 if days > 1 else 0
    best = None
    for n in range(max(1, days // 7)):
        for cuts in combinations(range(7, days - 6), n):
            ends = [0, *cuts, days]
            if n and min(b - a for a, b in zip(ends, ends[1:])) < 7:
                continue
            cost = sum(float(np.sum((series[a:b] - series[a:b].mean()) ** 2)) for a, b in zip(ends, ends[1:]))
            key = (round(cost + 3 * math.log(days) * noise * (n + 1), 6), n, cuts)
            best = key if best is None else min(best, key)
    ends = [0, *best[2], days]
    return list(zip(ends, ends[1:]))


def test_level_runs_equal_trying_all_divisions():
    random = np.random.default_rng(2)
    for days in (1, 13, 14, 21, 30):
        for shift in (0, 8):
            series = random.poisson(9, days).astype(float)
            series[days // 2:] += shift
            assert shifts.level_runs(series) == plain_runs(series)
    mirrored = np.array([5.0, 4, 5, 4, 5, 4, 5] + [30.0, 31] * 3 + [30.0] + [5.0, 4, 5, 4, 5, 4, 5])
    assert shifts.level_runs(mirrored) == plain_runs(mirrored)
    assert shifts.level_runs(np.full(40, 3.0)) == [(0, 40)]


def reviewed(spark, tables, wait):
    bought = {key_of(r): r for r in timed_users(spark, tables)}
    amounts = {key_of(r): r["tran_amount"] for r in transactions.enrich_transactions(spark, tables).collect()}
    out = []
    for r in reviews_of(spark, tables):
        txn = bought.get(key_of(r))
        if txn is not None and txn["timestamp"] <= r["reviewed_at"] <= txn["timestamp"] + wait:
            out.append((r["review_id"], *key_of(r), txn["nationality"], amounts[key_of(r)], txn["timestamp"],
                        r["reviewed_at"], r["is_fraud"]))
    return sorted(out, key=repr)


def plain_alerts(rows, purchases, span):
    """Follow (key, offset, time, payload) rows by the definition, keeping every purchase."""
    seen, busy, out = defaultdict(list), defaultdict(bool), []
    for key, offset, time, payload in sorted(rows, key=lambda r: r[1]):
        seen[key].append((time, payload))
        newest = max(t for t, _ in seen[key])
        recent = [r for r in seen[key] if r[0] > newest - span]
        many = len({p for _, p in recent}) >= purchases
        if many and not busy[key]:
            out.append((*key[:2], offset, key[2], min(recent)[0], max(recent)[0]))
        busy[key] = many
    return sorted(out, key=repr)


def totals_without(spark, tables, emails):
    out = defaultdict(lambda: [0, None])
    for r in transactions.project_detail_rows(spark, tables).collect():
        if r["email"] is None or r["email"].strip().lower() not in emails:
            total = out[r["tran_year"], r["nationality"]]
            total[0] += 1
            if r["tran_amount"] is not None:
                total[1] = (total[1] or 0) + Decimal(repr(r["tran_amount"]))
    return sorted(((*k, n, None if s is None else float(s)) for k, (n, s) in out.items()), key=repr)


def test_archive_restarted_midway_holds_every_transaction_once(spark, sf001):
    run = new_run_dir(spark, "archive_restart")
    records = topic(spark, sf001)
    for step, part in enumerate(offset_slices(records, 2)):
        publish_slices(records, [part], f"{run}/messages", step)
        streams.jobs.start_archive(
            streams.jobs.transactions(replay_stream(spark, f"{run}/messages", 8)), f"{run}/archive", f"{run}/chk",
            trigger=streams.AVAILABLE_NOW).awaitTermination()
    archived = streams.read_archive(spark, f"{run}/archive")
    assert rows_of(archived) == rows_of(transactions.enrich_transactions(spark, sf001).select(*archived.columns))


def test_expanded_message_has_its_five_fields(spark):
    """Made-up payloads: whole, null, damaged and not JSON at all."""
    payloads = ['{"results": [{"user": {"username": "ann"}}], "nationality": "IE", "seed": "s", "version": "1.0", '
                '"tran_detail": {"product_id": "p1", "tran_amount": 2.5}, "extra": 1}', None,
                '{"nationality": "FR", "seed": "s", "tran_detail": 7}', "no json"]
    records = spark.createDataFrame([("t", 0, i, None if p is None else p.encode()) for i, p in enumerate(payloads)],
                                    "topic string, partition int, offset long, value binary")
    got = ingest.expand_message(ingest.parse_messages(records))
    assert got.columns == [*RECORD_KEY, "results", "nationality", "seed", "version", "tran_detail"]
    whole, null, damaged, text = got.orderBy("offset").collect()
    assert whole["results"][0]["user"]["username"] == "ann" and whole["tran_detail"]["tran_amount"] == 2.5
    assert (whole["nationality"], whole["seed"], whole["version"]) == ("IE", "s", "1.0")
    assert null[3:] == (None,) * 5 and text[3:] == (None,) * 5
    assert damaged["nationality"] == "FR" and damaged["results"] is None and damaged["tran_detail"] is None


def customers_in(rows, low=None, high=None, side=None):
    return len({r[0] for r in rows if side is None or low <= r[side] <= high})


def check_release(rows, groups, least):
    """``rows`` are (username, zip, born, amount); every rule of the release holds for ``groups``."""
    seen = 0
    for g in groups:
        inside = [r for r in rows if g["zip_from"] <= r[1] <= g["zip_to"] and g["born_from"] <= r[2] <= g["born_to"]]
        amounts = [Decimal(repr(r[3])) for r in inside if r[3] is not None]
        assert (g["customers"], g["transactions"]) == (customers_in(inside), len(inside)) and g["customers"] >= least
        assert g["total_sales"] == (float(sum(amounts)) if amounts else None)
        seen += len(inside)
        for side in (1, 2):
            values = sorted({r[side] for r in inside})
            assert (values[0], values[-1]) == ((g["zip_from"], g["zip_to"]), (g["born_from"], g["born_to"]))[side - 1]
            for cut in values[:-1]:
                assert min(len({r[0] for r in inside if r[side] <= cut}),
                           len({r[0] for r in inside if r[side] > cut})) < least
    assert seen == len(rows)


def test_release_with_customers_in_several_places(spark):
    random = np.random.default_rng(3)
    rows = [(f"u{random.integers(0, 40)}", int(random.integers(0, 9)), int(random.integers(0, 4)), 1.25)
            for _ in range(150)]
    schema = "username string, zip int, born int, tran_amount double"
    groups = release.anonymous_sales(spark.createDataFrame(rows + [(None, 1, 1, 9.0), ("u", None, 1, 9.0)], schema), 5)
    check_release(rows, groups.collect(), 5)
    assert release.anonymous_sales(spark.createDataFrame(rows, schema), 41).isEmpty()


def plain_differences(left, right, keys):
    a, b = ({tuple(r[k] for k in keys): r.asDict() for r in s.collect()} for s in (left, right))
    out = []
    for key in a.keys() | b.keys():
        if a.get(key) != b.get(key):
            changed = ",".join(sorted(c for c in left.columns if key in a and key in b and a[key][c] != b[key][c]))
            out.append((*key, "only_left" if key not in b else "only_right" if key not in a else "changed",
                        changed or None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rows_per_range", [1, 20, 1000])
def test_store_differences_and_repair(spark, rows_per_range):
    base = spark.range(900).selectExpr("id % 7 AS part", "id", "if(id % 5 = 0, null, 'x' || id) AS a",
                                       "if(id % 3 = 0, null, 'x' || id) AS b", "id / 4 AS n")
    left = base.where("id % 211 <> 3")
    right = base.where("id % 307 <> 5").selectExpr(
        "n", "part", "id", "if(id % 101 = 0, b, a) AS a", "if(id % 101 = 0, a, if(id = 7, 'X7', b)) AS b")
    keys = ["part", "id"]
    found = store_sync.store_differences(left, right, keys, rows_per_range)
    assert rows_of(found) == plain_differences(left, right, keys)
    swapped = store_sync.store_differences(right, left, keys, rows_per_range)
    names = {"only_left": "only_right", "only_right": "only_left", "changed": "changed"}
    assert rows_of(swapped) == sorted(((*r[:2], names[r[2]], r[3]) for r in rows_of(found)), key=repr)
    mended = store_sync.repaired(left, right.select(left.columns), found, keys)
    assert store_sync.store_differences(left, mended, keys, rows_per_range).isEmpty()
    assert rows_of(mended) == rows_of(left)


def edits_between(a, b):
    """The textbook table of edit distances."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]
