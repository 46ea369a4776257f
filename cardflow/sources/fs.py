"""Small file-system helpers over Hadoop's FileSystem API (metadata only).

They work for any scheme the cluster supports (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one of that name."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def move_file(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to a new place, making the folders above it."""
    fs, source = _fs_and_path(spark, path)
    _, place = _fs_and_path(spark, target)
    fs.mkdirs(place.getParent())
    if not fs.rename(source, place):
        raise OSError(f"could not move {path} to {target}")
