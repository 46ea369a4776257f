"""Session settings and the shared work folder.

Every job pins the session time zone to UTC, because transaction dates and
record hours are defined in UTC.  Streaming checkpoints, sink folders and
lineage cuts go under the folder the cluster names in ``spark.checkpoint.dir``
so that they survive the loss of any executor.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


# Settings for a large cluster reading the full topic.  Shuffles start wide and
# adaptive execution coalesces them to about 256 MB per task; big streaming
# state lives in RocksDB with changelog checkpoints; progress reports (which
# carry the per-batch row and parse counts) are kept for long runs.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.numRecentProgressUpdates": "1000",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cardflow", settings: dict[str, str] | None = None
                  ) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI), plus ``settings``.

    With ``master=None`` the master comes from the launcher (spark-submit).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    spark = (
        builder
        .config("spark.sql.shuffle.partitions",
                (settings or {}).get("spark.sql.shuffle.partitions", str(shuffle_partitions)))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone; date texts and hours are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir``, or the folder
    given to ``setCheckpointDir``).  Only a local session without one gets a
    fresh folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder before running streaming jobs")
    root = tempfile.mkdtemp(prefix="cardflow-")
    _LOCAL_ROOTS[sc.applicationId] = root
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of a job; its writers create it."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder; a session that has already stopped leaves it in place."""
    with contextlib.suppress(Exception):
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write rows as Parquet to a fresh shared folder and read them from there.

    For an intermediate that several branches of a job use, or whose lineage is
    costly to repeat.  Every executor can read the folder, so a lost executor
    costs a re-read.  The folder is deleted when the Python process ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    atexit.register(delete_folder, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them from there.

    For a narrow intermediate that several branches of a job use: the
    branches read the written rows instead of recomputing them (and
    re-parsing the input), and lineage stops here, so a lost executor costs
    a re-read, not a recomputation.  The rows are cached while written, so
    they are computed once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
