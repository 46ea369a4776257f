"""Keyed draws equal an independent computation and stay in range."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardflow.functions import scalars
from cardflow.functions.draws import keyed_draw

identities = st.lists(
    st.tuples(st.text(alphabet="abc-_XYZ09", min_size=1, max_size=8),
              st.integers(0, 2**31 - 1), st.integers(0, 2**62), st.integers(0, 5)),
    min_size=1, max_size=200, unique=True)


def expected_draw(tag, topic, partition, offset, pos):
    digest = hashlib.md5(f"{tag}|{topic}:{partition}:{offset}|{pos}".encode()).hexdigest()
    return int(digest[:8], 16) / 2**32


@settings(max_examples=3, deadline=None)
@given(identities)
def test_draws_match_md5_definition(spark, rows):
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, pos int")
    out = df.select("*", *[keyed_draw(t).alias(t) for t in ["user", "card", "product", "amount"]],
                    scalars.derive_user_id(F.lit("u")).alias("user_id")).collect()
    for r in out:
        for tag in ["user", "card", "product", "amount"]:
            u = expected_draw(tag, r["topic"], r["partition"], r["offset"], r["pos"])
            assert r[tag] == u and 0 <= u < 1
        suffix = int(r["user_id"][1:])
        assert 0 <= suffix <= 1000
