"""Different customers per period from small daily summaries.

A day's summary holds its number of transactions and a HyperLogLog sketch of its
customers: for each of 4096 registers, the longest run of zero bits among the
hashes that fall on it.  Sketches merge by the larger value per register, so the
order of merging doesn't matter and adding a customer again changes nothing.  Any
period is answered from its days' summaries.

Registers are computed as ordinary groups.  Spark's own sketches would do, but
their estimates vary a little with the order in which they are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTERS = 4096  # errors of about 1.6 per cent
PERIODS = ["day", "week", "month"]
SUMMARY = "day date, transactions long, registers array<struct<register: int, zeros: int>>"


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One summary per UTC day; ``rows`` has username and timestamp, one row per transaction."""
    digest = F.xxhash64("username")
    rest = F.shiftrightunsigned(digest, 12)
    return (rows.where("username is not null")
            .groupBy(F.to_date("timestamp").alias("day"), F.pmod(digest, F.lit(REGISTERS)).cast("int").alias("register"))
            .agg(F.count("*").alias("n"), F.max(F.lit(53) - F.length(F.bin(rest))).alias("zeros"))
            .groupBy("day").agg(F.sum("n").alias("transactions"),
                                F.sort_array(F.collect_list(F.struct("register", "zeros"))).alias("registers")))


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """(period, first_day, transactions, customers) of every day, week from Monday, and month with sales.

    A day may have several summaries, such as one more for records that came late.
    """
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("first_day")) for p in PERIODS]))
    registers = (summaries.select(periods.alias("p"), "transactions", "registers")
                 .select("p.*", "transactions", F.posexplode("registers").alias("place", "r"))
                 .groupBy("period", "first_day", "r.register")
                 .agg(F.max("r.zeros").alias("zeros"),
                      F.sum(F.when(F.col("place") == 0, F.col("transactions")).otherwise(0)).alias("transactions")))
    empty = F.lit(REGISTERS) - F.count("*")
    estimate = F.lit(0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS ** 2) / (F.sum(F.pow(F.lit(2.0), -F.col("zeros"))) + empty)
    # With many registers still empty, their number tells more.
    counted = F.when((estimate <= 2.5 * REGISTERS) & (empty > 0), REGISTERS * F.log(REGISTERS / empty)).otherwise(estimate)
    return registers.groupBy("period", "first_day").agg(
        F.sum("transactions").alias("transactions"), F.round(counted).cast("bigint").alias("customers"))
