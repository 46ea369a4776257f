"""Customer scores by recency, frequency and money, and the history of customer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import money_parts, money_total
from cardflow.schema import TXN_KEY
from cardflow.session import write_once

SCORES = 5
PROFILE = ["email", "phone", "cell", "street", "city", "state", "zip"]


def customer_totals(rows: DataFrame) -> DataFrame:
    """Per username: latest timestamp, number of sales, total sales, and that total as a decimal."""
    exact, plain = money_parts(F.col("tran_amount"))
    return (rows.where(F.col("username").isNotNull()).groupBy("username")
            .agg(F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("sales"),
                 exact.alias("exact"), plain.alias("plain"))
            .select("username", "last_seen", "sales",
                    money_total(F.col("plain"), F.col("exact")).alias("total_sales"), "exact"))


def values_at_ranks(rows: DataFrame, columns: list[str], tie: str, groups: int) -> list[list]:
    """The values at the ends of the first ``groups`` - 1 of equal groups, in ascending order.

    Rows are sorted over all tasks (``tie`` splits equal values) and written with
    their places.  Only partition sizes and the wanted values reach the driver.
    """
    order = [F.col(c).asc_nulls_first() for c in columns] + [F.col(tie)]
    ordered = write_once(
        rows.select(*columns, tie).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()).drop(tie), "ranked_values")
    # An id's upper bits number the partition, its lower 33 bits the row inside.
    sizes = ordered.groupBy(F.shiftright("_at", 33).alias("part")).count().orderBy("part").collect()
    n = sum(s["count"] for s in sizes)
    places, before = [], 0
    ranks = [-(-k * n // groups) - 1 for k in range(1, groups)] if n else []
    for size in sizes:
        places += [(size["part"] << 33) + r - before for r in ranks
                   if before <= r < before + size["count"]]
        before += size["count"]
    found = {r["_at"]: [r[c] for c in columns]
             for r in ordered.where(F.col("_at").isin(places)).collect()}
    return [found[p] for p in places]


def score(rows: DataFrame, columns: list[str], tie: str, groups: int = SCORES) -> Column:
    """1 + floor(groups * b / n) for n rows, b of them strictly smaller; null is smallest.

    At least m rows are smaller than a value exactly if the m-th smallest is,
    so each row needs comparing with ``groups`` - 1 values only.
    """
    types = {c: rows.schema[c].dataType for c in columns}
    value = F.struct(*columns)
    total = F.lit(1)
    for limit in values_at_ranks(rows, columns, tie, groups):
        bound = F.struct(*[F.lit(x).cast(types[c]).alias(c) for c, x in zip(columns, limit)])
        total = total + (value > bound).cast("int")
    return total


def value_scores(rows: DataFrame) -> DataFrame:
    """Per username, totals and scores from 1 to 5; equal values share a score.

    ``rows`` has one row per transaction with username, timestamp and tran_amount.
    """
    customers = write_once(
        customer_totals(rows).withColumn("seen", F.unix_micros("last_seen")), "customer_totals")
    return customers.select(
        "username", "last_seen", "sales", "total_sales",
        score(customers, ["seen"], "username").alias("recency"),
        score(customers, ["sales"], "username").alias("frequency"),
        # Where a double can't tell two totals apart, the decimal can.
        score(customers, ["total_sales", "exact"], "username").alias("monetary"))


def profile_history(rows: DataFrame, range_seconds: int = 900) -> DataFrame:
    """One row per customer and version of their profile, with its time span and transactions.

    ``rows`` has one row per transaction with username, timestamp and the
    profile columns.  A version begins where the profile differs from the row
    before.  A customer's time is cut into ranges of ``range_seconds``; what
    came before or follows a range is carried over from small summaries.
    """
    order = ["timestamp", *TXN_KEY]
    span = F.floor(F.unix_micros("timestamp") / F.lit(range_seconds * 1_000_000))
    rows = write_once(
        rows.where(F.col("username").isNotNull())
        .select("username", span.alias("span"), *order, F.struct(*PROFILE).alias("profile")),
        "profile_rows")
    inside = Window.partitionBy("username", "span").orderBy(*order)
    spans = Window.partitionBy("username").orderBy("span")
    earlier = spans.rowsBetween(Window.unboundedPreceding, -1)

    summary = rows.groupBy("username", "span").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("profile", F.struct(*order)).alias("last"))
    carried = summary.select(
        "username", "span", F.lag("last").over(spans).alias("carried"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("n").over(Window.partitionBy("username")).alias("rows_in_all"))
    before = F.coalesce("before", "carried")
    starts = write_once(
        rows.withColumn("before", F.lag("profile").over(inside))
        .withColumn("place", F.row_number().over(inside))
        .join(carried, ["username", "span"])
        .where(before.isNull() | ~before.eqNullSafe(F.col("profile")))
        .select("username", "span", *order, "profile", "rows_in_all",
                F.struct((F.col("rows_before") + F.col("place")).alias("place"),
                         F.col("timestamp").alias("time")).alias("start")), "profile_versions")

    versions = starts.groupBy("username", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min("start").alias("first"))
    around = versions.select(
        "username", "span", F.lead("first").over(spans).alias("first_later"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"))
    following = F.coalesce("next", "first_later")
    return (starts.withColumn("next", F.lead("start").over(inside))
            .withColumn("number", F.row_number().over(inside))
            .join(around, ["username", "span"])
            .select("username", (F.col("versions_before") + F.col("number")).cast("int").alias("version"),
                    "profile.*", F.col("timestamp").alias("valid_from"),
                    following["time"].alias("valid_to"),
                    (F.coalesce(following["place"], F.col("rows_in_all") + 1) - F.col("start.place"))
                    .alias("transactions")))
