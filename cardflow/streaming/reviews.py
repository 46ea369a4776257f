"""Matching transactions with their fraud reviews as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.schema import TXN_KEY

WAIT = "90 days"
LATENESS = "60 days"


def reviewed_transactions(transactions: DataFrame, reviews: DataFrame, wait: str = WAIT,
                          lateness: str = LATENESS) -> DataFrame:
    """One row per review of a transaction, whichever of the two comes first.

    ``transactions`` has the transaction key, timestamp, nationality and
    tran_amount.  A review counts up to ``wait`` after its transaction.  Rows of
    either stream may come out of order by ``lateness``.  Both limits let the join
    forget transactions that no later review can match, so its state stays as
    large as the transactions of that time.
    """
    late_reviews = (reviews.withColumn("pos", F.coalesce("pos", F.lit(0)))
                    .select("review_id", *[F.col(k).alias(f"r_{k}") for k in TXN_KEY], "reviewed_at", "is_fraud")
                    .withWatermark("reviewed_at", lateness))
    same = [F.col(k) == F.col(f"r_{k}") for k in TXN_KEY]
    in_time = (F.col("reviewed_at") >= F.col("timestamp")) & (
        F.col("reviewed_at") <= F.col("timestamp") + F.expr(f"INTERVAL {wait}"))
    return (transactions.withWatermark("timestamp", lateness).join(late_reviews, [*same, in_time])
            .select("review_id", *TXN_KEY, "nationality", "tran_amount", "timestamp", "reviewed_at", "is_fraud"))
