"""Range-split ordered jobs (sessions, lateness), exact medians and identity groups,
each checked against a brute-force computation on rows the test builds."""

import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from cardflow.operators import identity, quantiles, records


def brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, ts in rows:
        by_key.setdefault(k, []).append(ts)
    for k, tss in by_key.items():
        tss.sort()
        start = prev = tss[0]
        n = 1
        for t in tss[1:]:
            if (t - prev).total_seconds() >= gap:
                out[(k, start)] = (prev + timedelta(seconds=gap), n)
                start, n = t, 0
            n += 1
            prev = t
        out[(k, start)] = (prev + timedelta(seconds=gap), n)
    return out


def test_sessions_cross_buckets(spark):
    # Made-up user keys and activity times for the test.
    rnd = random.Random(7)
    base = datetime(2026, 10, 1)
    rows = []
    # A hot key with a third of the rows, ordinary keys, and repeated timestamps.
    for _ in range(400):
        rows.append(("hot", base + timedelta(seconds=rnd.randint(0, 86400 * 3))))
    for i in range(800):
        rows.append((f"k{i % 40}", base + timedelta(seconds=rnd.randint(0, 86400 * 3))))
    rows += [("hot", rows[0][1])] * 3
    df = spark.createDataFrame(rows, "user_key string, timestamp timestamp")
    got = {(r[0], r[1]): (r[2], r[3])
           for r in records.sessions(df, "user_key", "timestamp", 1800).collect()}
    assert got == brute_sessions(rows, 1800)


def test_activity_crosses_ranges(spark):
    # Made-up user keys and activity times for the test; every tenth record has no key.
    rnd = random.Random(5)
    base = datetime(2026, 10, 1)
    rows = [("t", i % 3, i, None if i % 10 == 0 else b"hot" if i % 3 else b"k%d" % (i % 7),
             base + timedelta(seconds=rnd.randint(0, 4000))) for i in range(600)]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset long, key binary, timestamp timestamp")
    expected, seen = {}, {}
    for _, _, offset, key, ts in sorted(rows, key=lambda r: (r[4], *r[:3])):
        if key is None:
            expected[offset] = (None, None)
            continue
        n, before = seen.get(key, (0, None))
        seen[key] = (n + 1, ts)
        expected[offset] = (n + 1, None if before is None else (ts - before).total_seconds())
    got = {r["offset"]: (r["records_so_far"], r["gap_seconds"])
           for r in records.activity_so_far(df, range_seconds=60).collect()}
    assert got == expected


def test_late_records_cross_ranges(spark):
    rnd = random.Random(3)
    base = datetime(2026, 10, 1)
    rows = []
    for p in range(3):
        t = base
        for off in range(500):
            t = t + timedelta(seconds=rnd.randint(0, 120))
            late = rnd.random() < 0.05
            ts = t - timedelta(seconds=rnd.randint(700, 5000)) if late else t
            rows.append(("t", p, off, ts))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r["partition"], r["offset"]): r["lag_seconds"]
           for r in records.late_records(df, 600.0, range_size=37).collect()}
    expected = {}
    for p in range(3):
        high = None
        for (_, pp, off, ts) in sorted(r for r in rows if r[1] == p):
            if high is not None and (high - ts).total_seconds() > 600:
                expected[(p, off)] = (high - ts).total_seconds()
            high = ts if high is None else max(high, ts)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_exact_median_and_mad(spark):
    rnd = np.random.default_rng(11)
    rows = []
    for g, n in [("big", 3001), ("even", 10), ("one", 1), (None, 7)]:
        vals = np.round(rnd.lognormal(4, 1.5, n) * rnd.choice([-1, 1], n), 2)
        rows += [(g, float(v)) for v in vals]
    rows += [("even", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["med"], r["mad"]) for r in quantiles.median_and_mad(df, "g", "v").collect()}
    for g in ["big", "even", "one", None]:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        med = float(np.median(vals))
        mad = float(np.median(np.abs(vals - med)))
        assert abs(got[g][0] - med) < 1e-9 and abs(got[g][1] - mad) < 1e-9


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(5)
    # Made-up user names, e-mail addresses and phone numbers for the test.
    users = [f"user{i:03d}" for i in range(120)]
    rows = []
    for u in users:
        rows.append((u, f"{u}@mail.example", None))
    # Shared contact details link some users; a long chain tests transitivity.
    for i in range(0, 60):
        rows.append((users[i], None, f"phone{i // 2}"))
        rows.append((users[i + 1], None, f"phone{i // 2}"))
    for _ in range(20):
        a, b = rnd.sample(users[60:], 2)
        rows.append((a, f" {b.upper()}@MAIL.EXAMPLE", None))
    df = spark.createDataFrame(rows, "username string, email string, phone string")
    details = {"email": F.lower(F.trim(df["email"])), "phone": df["phone"]}
    nodes = df.selectExpr("username AS node").distinct()
    labels = identity.connected_components(nodes, identity.detail_links(df, "username", details))
    got = {r["username"]: (r["group_id"], r["group_size"])
           for r in identity.identity_groups(labels, "username").collect()}

    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for u, email, phone in rows:
        for key in ([("e", email.strip().lower())] if email else []) + ([("p", phone)] if phone else []):
            if key in owners:
                a, b = find(u), find(owners[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[key] = u
    groups = {}
    for u in users:
        groups.setdefault(find(u), []).append(u)
    expected = {}
    for members in groups.values():
        for u in members:
            expected[u] = (min(members), len(members))
    assert got == expected
