"""Exact medians per group without gathering a group into one task.

Values are first counted per (group, value), which folds repeats map-side.
Distinct values are then placed in coarse, order-preserving blocks; running
counts over the few blocks of a group find the block that holds each
middle rank, and only those blocks are ordered value by value.  No task
ever holds more than one block of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cardflow.session import write_once

# Blocks per doubling of magnitude; about 64 * 2 * 64 blocks cover all doubles.
BLOCKS_PER_OCTAVE = 64


def value_block(value: Column) -> Column:
    """A non-decreasing coarse key of a double: sign times log-scale bucket."""
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(value)) * F.lit(BLOCKS_PER_OCTAVE))
    return (F.signum(value) * mag).cast("bigint")


def exact_median(counts: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) with the median of an even count the mean of the two middle values.

    ``counts`` has one row per group and value, without null values, and its
    number of rows ``c``.
    """
    counts = counts.withColumn("blk", value_block(F.col(value)))
    blocks = counts.groupBy(group, "blk").agg(F.sum("c").alias("bc"))
    by_group = Window.partitionBy(group).orderBy("blk")
    blocks = blocks.select(
        group, "blk", "bc",
        (F.sum("bc").over(by_group.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bc"))
        .alias("before"),
        F.sum("bc").over(Window.partitionBy(group)).alias("n"))
    # The two middle ranks (1-based); equal when the count is odd.
    targets = blocks.select(
        group, "blk", "before", "bc",
        F.floor((F.col("n") + 1) / 2).alias("r_lo"),
        F.ceil((F.col("n") + 1) / 2).alias("r_hi"))
    wanted = targets.where(
        ((F.col("r_lo") > F.col("before")) & (F.col("r_lo") <= F.col("before") + F.col("bc")))
        | ((F.col("r_hi") > F.col("before")) & (F.col("r_hi") <= F.col("before") + F.col("bc"))))
    w_sel = wanted.select(F.col(group).alias("_wg"), F.col("blk").alias("_wb"),
                          "before", "r_lo", "r_hi")
    inside = counts.join(
        w_sel, counts[group].eqNullSafe(w_sel["_wg"]) & (counts["blk"] == w_sel["_wb"]))
    by_block = Window.partitionBy(group, "blk").orderBy(value)
    ranked = inside.select(
        group, value, "r_lo", "r_hi",
        (F.col("before") + F.sum("c").over(by_block.rowsBetween(Window.unboundedPreceding, 0))
         ).alias("upto"),
        "c")

    def covers(rank: str) -> Column:
        # A value covers the ranks (upto - c, upto].
        return (F.col(rank) > F.col("upto") - F.col("c")) & (F.col(rank) <= F.col("upto"))

    picked = ranked.groupBy(group).agg(
        F.max(F.when(covers("r_lo"), F.col(value))).alias("v_lo"),
        F.max(F.when(covers("r_hi"), F.col(value))).alias("v_hi"))
    return picked.select(group, ((F.col("v_lo") + F.col("v_hi")) / 2).alias("median"))


def median_and_mad(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, med, mad): the median and the median absolute deviation from it.

    Null values are ignored; groups with no value are absent.  The rows are
    counted once; the deviations come from the counted values.  The null group
    joins null-safely.
    """
    counts = write_once(values.where(F.col(value).isNotNull())
                        .groupBy(group, value).agg(F.count(F.lit(1)).alias("c")), "quantiles")
    med = exact_median(counts, group, value).select(F.col(group).alias("_mg"), F.col("median").alias("med"))
    dev = (counts.join(med, F.col(group).eqNullSafe(F.col("_mg")))
           .groupBy(group, F.abs(F.col(value) - F.col("med")).alias("dev")).agg(F.sum("c").alias("c")))
    mad = exact_median(dev, group, "dev").withColumnRenamed("median", "mad")
    return med.join(mad, F.col("_mg").eqNullSafe(F.col(group))).select(group, "med", "mad")
