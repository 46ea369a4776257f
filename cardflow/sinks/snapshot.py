"""A compacted changelog snapshot, folded forward one increment at a time.

Serving reads one document per key from the snapshot instead of rescanning
the whole changelog.  Each fold writes a new version folder, so a failed
fold leaves the previous version intact and a retry starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.changelog import fold_into_snapshot
from cardflow.sources.fs import list_children

_PREFIX = "v"


def _versions(spark: SparkSession, store_dir: str) -> list[int]:
    out = []
    for name in list_children(spark, store_dir):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _version_path(store_dir: str, version: int) -> str:
    return f"{store_dir.rstrip('/')}/{_PREFIX}{version:08d}"


def read_snapshot(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The newest snapshot version, or None before the first fold."""
    versions = _versions(spark, store_dir)
    if not versions:
        return None
    return spark.read.parquet(_version_path(store_dir, versions[-1]))


def fold_increment(spark: SparkSession, store_dir: str, increment: DataFrame,
                   key: str, measure: str) -> DataFrame:
    """Fold documents newer than the snapshot's greatest id into a new version."""
    versions = _versions(spark, store_dir)
    snapshot = read_snapshot(spark, store_dir)
    if snapshot is not None:
        mark = snapshot.agg(F.max("_id")).first()[0]
        if mark is not None:
            increment = increment.where(F.col("_id") > F.lit(mark))
    folded = fold_into_snapshot(snapshot, increment, key, measure)
    target = _version_path(store_dir, (versions[-1] + 1) if versions else 1)
    folded.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
