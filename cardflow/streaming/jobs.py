"""Structured Streaming jobs over the message topic.

One stream definition (parse, explode, flatten, enrich) feeds independent
queries: the JSON archive, the detail store, running aggregates with their
changelogs, and a console view.  Every query has its own checkpoint, so a
restart resumes each from where it stopped, and every batch writer is keyed
by batch id, so a replayed batch leaves the stores unchanged.  The same
transforms serve batch jobs; only sources and sinks differ.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardflow.operators import aggregates, enrich, ingest
from cardflow.schema import ARCHIVE_COLUMNS, DETAIL_COLUMNS, RECORD_KEY, TXN_KEY
from cardflow.streaming.stores import write_batch

DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available_now"
ROWS_METRIC = "rows"
PARSE_METRIC = "parse_quality"
PARSE_KINDS = ["null_value", "unparsable", "damaged", "no_results", "ok"]

# Where micro-batches go: a folder of files keyed by batch id, or any function
# of (batch, batch id) that can be repeated safely (see ``sinks.external``).
BatchWriter = Callable[[DataFrame, int], None]
Store = str | BatchWriter


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """A processing-time interval such as '5 seconds', or 'available_now' to drain and stop."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def parsed_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed records, with per-batch counts of each parse outcome as observed metrics."""
    keep = list(RECORD_KEY) if keep is None else keep
    parsed = ingest.parse_messages(records, keep)
    return parsed.observe(
        PARSE_METRIC, *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in PARSE_KINDS])


def transactions(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enriched transaction rows (identity, pos, 30 archive columns) of a record stream."""
    keep = list(RECORD_KEY) if keep is None else keep
    flat = ingest.flatten_users(ingest.explode_users(parsed_records(records, keep), keep), keep)
    return enrich.enrich_transactions(flat, keep)


def detail(enriched: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Detail rows plus year."""
    return enrich.project_detail_rows(enriched, keep)


def counted(df: DataFrame) -> DataFrame:
    """Report the rows of each micro-batch as the observed metric ``rows``."""
    return df.observe(ROWS_METRIC, F.count(F.lit(1)).alias(ROWS_METRIC))


def start_archive(enriched: DataFrame, path: str, checkpoint: str,
                  columns: list[str] | None = None, trigger: str = DEFAULT_TRIGGER,
                  name: str | None = None) -> StreamingQuery:
    """Append enriched rows to a JSON-lines archive with a commit log.

    The file sink lists each finished micro-batch's files in ``_spark_metadata``;
    a batch reader of the folder sees committed files only.
    """
    columns = ARCHIVE_COLUMNS if columns is None else columns
    out = counted(enriched.select(*TXN_KEY, *columns))
    writer = (out.writeStream.format("json").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def _batch_writer(store: Store, replay: Iterable[int] = ()) -> BatchWriter:
    """The store's writer; batch ids in ``replay`` are delivered twice, as after a failure."""
    replay = set(replay)

    def write(df: DataFrame, batch_id: int) -> None:
        for _ in range(2 if batch_id in replay else 1):
            if callable(store):
                store(df, batch_id)
            else:
                write_batch(df, batch_id, store)
    return write


def start_detail_store(enriched: DataFrame, store: Store, checkpoint: str,
                       trigger: str = DEFAULT_TRIGGER, name: str | None = None,
                       replay: Iterable[int] = ()) -> StreamingQuery:
    """Write each micro-batch of detail rows to the keyed detail store."""
    rows = counted(enriched.select(*TXN_KEY, *DETAIL_COLUMNS))
    writer = (rows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(store, replay)))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def _start(writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start a query; a stateful one keeps its state partition count from its first start."""
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.active()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start_changelog(detail_rows: DataFrame, spec: aggregates.Aggregate, store: Store,
                    checkpoint: str, trigger: str = DEFAULT_TRIGGER, name: str | None = None,
                    replay: Iterable[int] = (), state_partitions: int | None = None
                    ) -> StreamingQuery:
    """Run one aggregate in update mode and store each batch's changed totals with its batch id.

    Partial aggregation folds each batch map-side, so the state sees at most
    one row per key and task; a few state partitions (``state_partitions``)
    suffice for keys such as years or countries, whatever the input volume.
    """
    totals = aggregates.aggregate(counted(detail_rows), spec)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(store, replay)))
    if name:
        writer = writer.queryName(name)
    return _start(with_trigger(writer, trigger), state_partitions)


def start_console(detail_rows: DataFrame, spec: aggregates.Aggregate, checkpoint: str,
                  store: Store | None = None, trigger: str = DEFAULT_TRIGGER,
                  name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Print each batch's changed totals, all rows and whole values, optionally also storing them.

    Rows come to the printing process one partition at a time.
    """
    totals = aggregates.aggregate(counted(detail_rows), spec)

    def show(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            print(f"Batch: {batch_id}\n{' | '.join(df.columns)}", file=sys.stdout)
            for row in df.toLocalIterator():
                print(" | ".join(map(str, row)), file=sys.stdout)
            if store:
                _batch_writer(store)(df, batch_id)
        finally:
            df.unpersist()

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(show))
    if name:
        writer = writer.queryName(name)
    return _start(with_trigger(writer, trigger), state_partitions)


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> dict[str, bool]:
    """Wait until every query ends; when one fails, stop the rest.  Returns success per query."""
    failed = False
    while any(q.isActive for q in queries):
        try:
            spark.streams.awaitAnyTermination()
        except StreamingQueryException:
            failed = True
        spark.streams.resetTerminated()
        if failed or any(q.exception() is not None for q in queries if not q.isActive):
            for q in queries:
                if q.isActive:
                    q.stop()
            break
    return {q.name or str(q.id): q.exception() is None for q in queries}


def start_all_aggregates(detail_rows: DataFrame, store_dirs: dict[str, str], checkpoint: str,
                         trigger: str = DEFAULT_TRIGGER, name: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep all five running aggregates in one query and one state store.

    One grouping-sets aggregate in update mode replaces five queries, so the
    stream is read and parsed once.  Each batch's changed groups are split by
    grouping id into the five changelogs (``store_dirs``: aggregate name to
    folder), each keyed by batch id.
    """
    grouped = aggregates.grouped_all(counted(detail_rows))

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for agg_name, store_dir in store_dirs.items():
                write_batch(aggregates.split_grouped(df, agg_name), batch_id, store_dir)
        finally:
            df.unpersist()

    writer = (grouped.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    return _start(with_trigger(writer, trigger), state_partitions)


def start_all(records: DataFrame, archive_dir: str, stores: dict[str, Store], checkpoints: str,
              trigger: str = DEFAULT_TRIGGER, state_partitions: int | None = None
              ) -> list[StreamingQuery]:
    """Start the archive and every named store from one record stream, live or replayed.

    ``stores`` maps "detail", "console" or an aggregate's name to where its
    batches go.  Each query has its own folder under ``checkpoints`` and is
    named after its store.
    """
    txns = transactions(records)
    details = detail(txns)
    specs = {spec.name: spec for spec in aggregates.ALL_AGGREGATES}
    queries = [start_archive(txns, archive_dir, f"{checkpoints}/archive", None, trigger, "archive")]
    for name, store in stores.items():
        chk = f"{checkpoints}/{name}"
        if name == "detail":
            queries.append(start_detail_store(txns, store, chk, trigger, name))
        elif name == "console":
            queries.append(start_console(details, aggregates.YEAR_COUNTRY_SALES, chk, store, trigger,
                                         name, state_partitions))
        else:
            queries.append(start_changelog(details, specs[name], store, chk, trigger, name,
                                           state_partitions=state_partitions))
    return queries
