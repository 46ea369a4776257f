"""Sales figures for publication, in groups that no few customers make up alone.

All customers begin as one group over postal areas and birth years.  In each round,
every group is cut in two where both parts keep enough customers, as evenly as
possible, until no group can be cut.  Rounds grow with the logarithm of the number
of groups.  All groups of a round are cut by the same few aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.session import write_once

MIN_CUSTOMERS = 10


def best_cuts(holders: DataFrame, sides: list[str], least: int) -> DataFrame:
    """(group, side, at): per group that can be cut, the column and the last value of the lower part.

    A customer may stand on both sides of a cut.  They count below it if their
    smallest value does, and above it if their largest does.
    """
    reach = holders.groupBy("group", "username").agg(
        *[f(s).alias(f"{name}_{s}") for s in sides for f, name in ((F.min, "low"), (F.max, "high"))])
    ends = F.explode(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"{name}_{s}").alias("at"), F.lit(int(name == "low")).alias("low"))
        for s in sides for name in ("low", "high")]))
    values = reach.select("group", ends.alias("e")).groupBy("group", "e.side", "e.at").agg(
        F.sum("e.low").alias("begin"), F.sum(1 - F.col("e.low")).alias("end"))
    # Only distinct values are ordered here, not customers.
    along = Window.partitionBy("group", "side").orderBy("at")
    cuts = (values.withColumn("below", F.sum("begin").over(along))
            .withColumn("above", F.sum("end").over(Window.partitionBy("group", "side")) - F.sum("end").over(along))
            .where((F.col("below") >= least) & (F.col("above") >= least)))
    best = F.max_by(F.struct("side", "at"), F.struct(F.least("below", "above"), "side", "at"))
    return cuts.groupBy("group").agg(best.alias("cut")).select("group", "cut.side", "cut.at")


def group_cells(holders: DataFrame, sides: list[str], least: int) -> DataFrame:
    """(group, *sides): the group of every combination of values; ``holders`` has username and sides."""
    open_groups = write_once(holders.select("username", *sides).distinct().withColumn("group", F.lit("")), "release")
    done = None
    while True:
        cuts = write_once(best_cuts(open_groups, sides, least), "release")
        parts = open_groups.join(cuts, "group", "left")
        closed = parts.where("side is null").select("group", *sides).distinct()
        done = closed if done is None else done.unionAll(closed)
        if cuts.isEmpty():
            return done
        value = F.coalesce(*[F.when(F.col("side") == s, F.col(s)) for s in sides])
        open_groups = write_once(parts.where("side is not null").select(
            F.concat("group", F.when(value <= F.col("at"), "a").otherwise("b")).alias("group"),
            "username", *sides), "release")


def anonymous_sales(rows: DataFrame, least: int = MIN_CUSTOMERS) -> DataFrame:
    """Sales per range of zip and born, each with at least ``least`` customers.

    ``rows`` has one row per sale with username, zip, born and tran_amount.  No
    group can be cut any further.  With too few customers in all there is no row.
    """
    rows = write_once(rows.dropna(subset=["username", "zip", "born"]), "release")
    groups = group_cells(rows, ["zip", "born"], least)
    return rows.join(groups, ["zip", "born"]).groupBy("group").agg(
        F.min("zip").alias("zip_from"), F.max("zip").alias("zip_to"),
        F.min("born").alias("born_from"), F.max("born").alias("born_to"),
        F.count_distinct("username").alias("customers"), F.count("*").alias("transactions"),
        money_sum(F.col("tran_amount")).alias("total_sales")).where(F.col("customers") >= least).drop("group")
