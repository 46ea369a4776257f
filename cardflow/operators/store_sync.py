"""Finding and repairing differences between two stores of the same keyed rows.

Keys are dealt into ranges by hash.  Each store is summarised by a count and a
digest per range, and 256 ranges at a time by a digest of theirs.  Comparison goes
from these down, and only rows of ranges that differ are read side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import write_once

ROWS_PER_RANGE = 1000
MAX_RANGES = 1 << 20  # bounds the list of differing ranges, which every task gets
FAN_OUT_BITS = 8


def _range_of(keys: list[str], ranges: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("range")


def range_digests(store: DataFrame, keys: list[str], ranges: int) -> DataFrame:
    """(range, n, digest, other): rows of each key range and two digests that no order changes."""
    columns = sorted(store.columns)
    # Hashes skip nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    return store.groupBy(_range_of(keys, ranges)).agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(*columns, nulls)).alias("digest"),
        F.bit_xor(F.xxhash64(nulls, *columns, F.lit("other"))).alias("other"))


def _unequal(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    sides = [d.select(key, F.struct("n", "digest", "other").alias(name))
             for d, name in ((left, "a"), (right, "b"))]
    return sides[0].join(sides[1], key, "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select(key)


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ranges on which two stores' digests differ, found from groups of ranges down."""
    sides = [d.withColumn("group", F.shiftright("range", FAN_OUT_BITS)) for d in (left, right)]
    groups = _unequal(*[s.groupBy("group").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("other").alias("other"))
        for s in sides], "group")
    return _unequal(*[s.join(groups, "group", "left_semi") for s in sides], "range")


def store_differences(left: DataFrame, right: DataFrame, keys: list[str],
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row per key that the stores hold differently: the key, ``kind`` and ``changed``.

    kind is only_left, only_right or changed; changed lists the differing columns by
    name.  Both stores have the same columns and one row per key.  Null equals null only.
    """
    values = sorted(c for c in left.columns if c not in keys)
    right = right.select(left.columns)
    ranges = min(MAX_RANGES, max(1, -(-max(left.count(), right.count()) // rows_per_range)))
    found = write_once(differing_ranges(*[write_once(range_digests(s, keys, ranges), "store_sync")
                                          for s in (left, right)]), "store_sync")
    a, b = [s.withColumn("range", _range_of(keys, ranges)).join(F.broadcast(found), "range", "left_semi")
            .select(*keys, F.struct(*values).alias(name)) for s, name in ((left, "a"), (right, "b"))]
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{v}").eqNullSafe(F.col(f"b.{v}")), F.lit(v)) for v in values]))
    kind = (F.when(F.col("b").isNull(), "only_left").when(F.col("a").isNull(), "only_right")
            .when(F.size(changed) > 0, "changed"))
    return a.join(b, keys, "full_outer").withColumn("kind", kind).where("kind is not null").select(
        *keys, "kind", F.when(F.col("kind") == "changed", F.array_join(changed, ",")).alias("changed"))


def repaired(left: DataFrame, right: DataFrame, differences: DataFrame, keys: list[str]) -> DataFrame:
    """The right store after taking over the left store's rows wherever they differ."""
    wrong = differences.select(keys)
    return right.join(wrong, keys, "left_anti").unionByName(left.join(wrong, keys, "left_semi"))
