"""Fraud labels and the classifier's held-out ranking quality."""

import os

from cardflow.operators import fraud
from cardflow.plans import analytics


def pairwise_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_latest_review_wins(spark):
    # Made-up review outcomes for the test.
    rows = [(1, "t", 0, 5, None, "2026-11-01 00:00:00", "legit ", 0),
            (2, "t", 0, 5, 0, "2026-11-03 00:00:00", "FRAUD", 1),
            (3, "t", 0, 6, 0, "2026-11-02 00:00:00", "fraud", 1),
            (4, "t", 0, 6, 0, "2026-11-02 00:00:00", "unclear", None)]
    reviews = spark.createDataFrame(rows, "review_id bigint, topic string, partition int, "
                                          "offset bigint, pos int, reviewed_at string, "
                                          "outcome string, is_fraud int").selectExpr(
        "review_id", "topic", "partition", "offset", "pos",
        "CAST(reviewed_at AS TIMESTAMP) AS reviewed_at", "outcome", "is_fraud")
    labels = {r["offset"]: (r["is_fraud"], r["review_id"], r["reviews"])
              for r in fraud.current_labels(reviews).collect()}
    assert labels == {5: (1, 2, 2), 6: (None, 4, 2)}
    conflicts = [(r["offset"], r["outcomes"]) for r in fraud.review_conflicts(reviews).collect()]
    assert conflicts == [(5, "fraud,legit")]


def test_held_out_auc(spark, data_root):
    scored = analytics.fraud_model_train(spark, os.path.join(data_root, "sf0.1")).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    assert all(r["offset"] % 5 == 0 for r in scored)
    assert pairwise_auc([(r["is_fraud"], r["score"]) for r in scored]) >= 0.70


def test_scores_without_both_labels_to_learn_from(spark):
    rows = spark.range(4).selectExpr("cast(0 as double) AS label", *[f"cast(id as double) AS {f}" for f in fraud.FEATURES])
    for known in (rows.limit(0), rows):
        scored = fraud.score(fraud.train(known), rows).collect()
        assert len(scored) == 4 and all(abs(r["score"] - 0.5) < 1e-6 for r in scored)
