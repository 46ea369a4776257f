"""Counts of every micro-batch, stored as the batch ends.

Spark keeps only the newest progress reports of a query.  A listener writes
each report's observed metrics to a small file named by query and batch, so the
counts of all batches stay, also those of a run that fails later.  A batch that
runs again replaces its file.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from cardflow.sources.fs import list_children, write_text


class _Recorder(StreamingQueryListener):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.running: set[str] = set()
        self.changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        with self.changed:
            self.running.add(str(event.id))

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counts = {k: v for row in (progress.observedMetrics or {}).values()
                  for k, v in row.asDict().items()}
        if counts:
            line = {"query_name": progress.name, "batch_id": progress.batchId} | counts
            write_text(self.spark, f"{self.folder}/{progress.id}-{progress.batchId}.json",
                       json.dumps(line))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.running.discard(str(event.id))
            self.changed.notify_all()


@contextmanager
def recorded_metrics(spark: SparkSession, folder: str) -> Iterator[None]:
    """Store the observed metrics of all queries started inside; they must end inside, too."""
    recorder = _Recorder(spark, folder)
    spark.streams.addListener(recorder)
    try:
        yield
        with recorder.changed:
            if not recorder.changed.wait_for(lambda: not recorder.running, timeout=300):
                raise RuntimeError("a query's last reports didn't arrive")
    finally:
        spark.streams.removeListener(recorder)


def read_metrics(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """One row per query and batch: query_name, batch_id and the named counts."""
    schema = f"query_name string, batch_id bigint, {columns}"
    if not list_children(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(folder)
