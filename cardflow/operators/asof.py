"""As-of joins: what was in force at the moment of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force_at(events: DataFrame, at: str, versions: DataFrame, since: str, key: str,
                order: str, range_seconds: int = 86400) -> DataFrame:
    """Events plus ``found``, the newest version of their key that began by time ``at``, else null.

    A version that begins at the very moment of the event counts; of several that
    do, the one with the greatest ``order``.  Events with a null key find none.

    A key's time is cut into ranges, so a key with a large share of all rows is
    spread over many tasks.  The version that is in force when a range begins is
    carried over from one row per key and range.
    """
    span = F.lit(range_seconds * 1_000_000)
    columns = F.struct(*[c for c in versions.columns if c != key])
    steps = versions.where(F.col(key).isNotNull()).select(
        key, F.unix_micros(since).alias("_time"), F.col(order).alias("_order"), columns.alias("_version"),
        F.lit(None).cast(events.schema).alias("_event"))
    rows = steps.unionByName(events.where(F.col(key).isNotNull()).select(
        key, F.unix_micros(at).alias("_time"), F.lit(None).cast(steps.schema["_order"].dataType).alias("_order"),
        F.lit(None).cast(steps.schema["_version"].dataType).alias("_version"),
        F.struct(*events.columns).alias("_event"))).withColumn("_range", F.floor(F.col("_time") / span))

    # Versions come before the events of their moment.
    inside = Window.partitionBy(key, "_range").orderBy("_time", F.col("_order").asc_nulls_last())
    newest = F.last("_version", ignorenulls=True)
    ranges = rows.groupBy(key, "_range").agg(
        F.max_by("_version", F.when(F.col("_version").isNotNull(), F.struct("_time", "_order"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(key, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = (rows.withColumn("_newest", newest.over(inside.rowsBetween(Window.unboundedPreceding, 0)))
             .where("_event is not null").join(carried, [key, "_range"])
             .select("_event.*", F.coalesce("_newest", "_carried").alias("found")))
    return found.unionByName(events.where(F.col(key).isNull()).withColumn(
        "found", F.lit(None).cast(found.schema["found"].dataType)))
