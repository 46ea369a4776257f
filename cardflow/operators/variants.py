"""Texts that differ only in case or surrounding white space.

Producers send free text for countries and card types, so 'IE', 'ie' and
' IE' arrive as separate groups.  Counting per raw text first (folded
map-side) leaves one small row per distinct text; the grouping by
normalised text then runs over those rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cardflow.functions.money import money_parts, money_total


def normalised(text: Column) -> Column:
    """Leading and trailing white space removed, upper-cased."""
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def text_variants(rows: DataFrame, column: str, count_name: str = "transactions") -> DataFrame:
    """(norm, raw text, rows, share) for every normalised text with two or more raw forms."""
    per_text = (rows.where(F.col(column).isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    w = Window.partitionBy("norm")
    with_norm = per_text.select(normalised(F.col(column)).alias("norm"), column, count_name)
    return (with_norm
            .select("norm", column, count_name,
                    F.count(F.lit(1)).over(w).alias("texts"),
                    F.sum(count_name).over(w).alias("norm_total"))
            .where(F.col("texts") >= 2)
            .select("norm", column, count_name,
                    (F.col(count_name) / F.col("norm_total")).cast("double").alias("share")))


def sales_by_norm(rows: DataFrame, column: str, amount: str) -> DataFrame:
    """Per exact text: its rows and sales, beside those of all texts with the same norm.

    Null is a text and a norm of its own.
    """
    exact, plain = money_parts(F.col(amount))
    per_text = (rows.groupBy(column)
                .agg(F.count(F.lit(1)).alias("transactions"), exact.alias("exact"),
                     plain.alias("plain"))
                .withColumn("norm", normalised(F.col(column)))
                .withColumn("total_sales", money_total(F.col("plain"), F.col("exact"))))
    w = Window.partitionBy("norm")
    norm_plain = F.when(F.count("plain").over(w) > 0, F.sum("total_sales").over(w))
    return per_text.select(
        "norm", column, "transactions", "total_sales",
        F.sum("transactions").over(w).alias("norm_transactions"),
        money_total(norm_plain, F.sum("exact").over(w)).alias("norm_total_sales"))
