"""Event-time windows over transactions, keyed by the record's create time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum


def sales_per_window(rows: DataFrame, ts: str, length: str, slide: str | None = None,
                     keys: list[str] | None = None) -> DataFrame:
    """Transactions, rows with an amount and exact sales per time window (and keys).

    Windows are aligned to the epoch; with a slide, each row falls into
    ``length / slide`` windows.  Every row counts, late or not.
    """
    keys = [] if keys is None else keys
    win = F.window(F.col(ts), length, slide) if slide else F.window(F.col(ts), length)
    out = rows.groupBy(win.alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("tran_amount").alias("amount_rows"),
        money_sum(F.col("tran_amount")).alias("total_sales"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "transactions", "amount_rows", "total_sales")


def batch_of_hour(ts: str, anchor: str) -> F.Column:
    """Whole hours from the anchor instant to the timestamp, rounded down."""
    micros = F.unix_micros(F.col(ts)) - F.unix_micros(F.lit(anchor).cast("timestamp"))
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
