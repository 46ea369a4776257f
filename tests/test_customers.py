"""Customer histories against a plain walk over the ordered rows."""

import random
from datetime import datetime, timedelta
from itertools import groupby

from cardflow.operators.customers import PROFILE, profile_history
from cardflow.plans import transactions


def walk(rows):
    """(username, version, *profile, valid_from, valid_to, transactions) by walking each customer."""
    out = []
    rows = sorted((r for r in rows if r["username"] is not None), key=lambda r: (
        r["username"], r["timestamp"], r["topic"], r["partition"], r["offset"], r["pos"]))
    for name, own in groupby(rows, key=lambda r: r["username"]):
        versions = [(k, list(g)) for k, g in groupby(own, key=lambda r: tuple(r[c] for c in PROFILE))]
        begins = [g[0]["timestamp"] for _, g in versions] + [None]
        out += [(name, i + 1, *profile, begins[i], begins[i + 1], len(g))
                for i, (profile, g) in enumerate(versions)]
    return sorted(out, key=repr)


def test_profile_history_crosses_ranges(spark):
    # Made-up customers for the test: few addresses, so old ones return; nulls and equal times.
    rnd = random.Random(11)
    base = datetime(2026, 10, 1)
    rows = [("t", i % 2, i, 0, base + timedelta(seconds=rnd.randint(0, 900)),
             rnd.choice(["hot", "hot", "a", "b", None]), rnd.choice(["x@example.org", None]),
             None, None, None, rnd.choice(["Cork", "Cork", "Galway"]), None, 1) for i in range(400)]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset long, pos int, timestamp timestamp, username string,"
              "email string, phone string, cell string, street string, city string, state string, zip int")
    got = sorted((tuple(r) for r in profile_history(df, range_seconds=20).collect()), key=repr)
    assert got == walk(r.asDict() for r in df.collect())


def test_profile_history_of_the_topic(spark, sf001):
    history = transactions.customer_profile_history(spark, sf001)
    rows = transactions.flatten_users(spark, sf001).where("username is not null")
    assert history.agg({"transactions": "sum"}).first()[0] == rows.count()
    assert history.select("username").distinct().count() == rows.select("username").distinct().count()
