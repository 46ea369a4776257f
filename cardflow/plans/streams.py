"""Streaming jobs run over a replay of the landed topic.

Each job lands the topic as offset-ordered file slices in a fresh run folder
under the shared checkpoint folder, runs its streaming queries with an
available-now trigger (drain everything, in several micro-batches, then
stop) and returns what the sinks hold as a batch DataFrame.  Against a live
broker the same ``start_*`` functions run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.money import money_sum
from cardflow.operators import aggregates, changelog, fraud, ingest
from cardflow.plans.analytics import fraud_model_train
from cardflow.plans.stages import topic
from cardflow.schema import (
    ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, DETAIL_COLUMNS, RECORD_KEY, SECRET_COLUMNS, TOPIC_SCHEMA,
    TXN_KEY)
from cardflow.session import new_run_dir
from cardflow.sources.fs import list_children
from cardflow.sources.topic_stream import offset_slices, publish_slices, replay_stream
from cardflow.streaming import jobs
from cardflow.streaming.dedup import FIRSTS_SCHEMA, first_deliveries, first_records
from cardflow.streaming.metrics import read_metrics, recorded_metrics
from cardflow.streaming.stores import final_count_state, read_store, upserted, write_batch

AVAILABLE_NOW = jobs.AVAILABLE_NOW
SLICES = 4
# State partitions of the running aggregates: their keys (years, countries,
# card types) are few, and each batch arrives folded map-side, so a handful
# of state tasks serves any input volume.
STATE_PARTITIONS = 4

IDENTITY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])
ARCHIVE_ROW_SCHEMA = T.StructType(IDENTITY_SCHEMA.fields + ARCHIVE_SCHEMA.fields)
DETAIL_ROW_SCHEMA = T.StructType(
    IDENTITY_SCHEMA.fields + [ARCHIVE_SCHEMA[c] for c in DETAIL_COLUMNS])

SPECS = {
    "year": aggregates.YEAR_COUNT,
    "country": aggregates.COUNTRY_COUNT,
    "card_count": aggregates.CARD_COUNT,
    "card_sales": aggregates.CARD_SALES,
    "year_country": aggregates.YEAR_COUNTRY_SALES,
}


def _output_schema(spec: aggregates.Aggregate) -> T.StructType:
    """Declared schema of an aggregate's changelog rows (keys, then measure)."""
    types = {"tran_year": T.IntegerType(), "nationality": T.StringType(),
             "tran_card_type": T.StringType()}
    measure = T.LongType() if spec.kind == "count" else T.DoubleType()
    return T.StructType([T.StructField(k, types[k]) for k in spec.keys]
                        + [T.StructField(spec.output, measure)])


def replay(spark: SparkSession, tables_dir: str, job: str,
           slices: int = SLICES) -> tuple[str, DataFrame]:
    """A fresh run folder and a stream over the landed topic, one slice per micro-batch.

    There are at least ``slices`` of them, and more for a large topic.
    """
    run = new_run_dir(spark, job)
    records = topic(spark, tables_dir)
    files = publish_slices(records, offset_slices(records, slices), f"{run}/landing")
    return run, replay_stream(spark, f"{run}/landing", files)


def source_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream, in offset order, and landed as Parquet: one row per record."""
    run, stream = replay(spark, tables_dir, "source")
    q = (jobs.counted(stream).writeStream.format("parquet").outputMode("append")
         .option("path", f"{run}/records").option("checkpointLocation", f"{run}/chk/source"))
    jobs.with_trigger(q, AVAILABLE_NOW).start().awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/records")


def read_archive(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Committed archive rows read with the declared schema (missing keys are nulls)."""
    schema = ARCHIVE_ROW_SCHEMA if columns is None else T.StructType(
        IDENTITY_SCHEMA.fields + [ARCHIVE_SCHEMA[c] for c in columns])
    return spark.read.schema(schema).json(path)


def final_totals(spark: SparkSession, store_dir: str, spec: aggregates.Aggregate) -> DataFrame:
    """The running state after the stream: each group's changelog row of the greatest batch."""
    log = read_store(spark, store_dir, _output_schema(spec))
    return changelog.latest_batch_per_key(log, list(spec.keys), spec.output)


def run_archive(spark: SparkSession, tables_dir: str,
                columns: list[str] | None = None) -> str:
    """Stream the topic into a JSON archive with a commit log; returns the run folder.

    The parse outcome counts of every micro-batch are written beside the
    archive as the batch ends.
    """
    run, stream = replay(spark, tables_dir, "archive")
    with recorded_metrics(spark, f"{run}/metrics"):
        q = jobs.start_archive(jobs.transactions(stream), f"{run}/archive", f"{run}/chk/archive",
                               columns, AVAILABLE_NOW, "archive_transactions_stream")
        q.awaitTermination()
    return run


def archive_transactions_stream(spark: SparkSession, tables_dir: str,
                                columns: list[str] | None = None) -> DataFrame:
    """Stream the topic into the JSON archive; return the committed archive rows."""
    run = run_archive(spark, tables_dir, columns)
    return read_archive(spark, f"{run}/archive", columns)


def archive_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch parse outcome counts recorded while archiving the topic."""
    run = run_archive(spark, tables_dir)
    kinds = ", ".join(f"{k} bigint" for k in jobs.PARSE_KINDS)
    return read_metrics(spark, f"{run}/metrics", kinds).drop("query_name")


def archive_without_secrets_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive stream with credentials, hashes and service numbers left out."""
    kept = [c for c in ARCHIVE_COLUMNS if c not in SECRET_COLUMNS]
    return archive_transactions_stream(spark, tables_dir, kept)


def detail_store_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream detail rows into the keyed store; return the store after all upserts."""
    run, stream = replay(spark, tables_dir, "detail")
    q = jobs.start_detail_store(jobs.transactions(stream), f"{run}/detail", f"{run}/chk/detail",
                                AVAILABLE_NOW, "detail_store_upsert_stream")
    q.awaitTermination()
    return upserted(read_store(spark, f"{run}/detail", DETAIL_ROW_SCHEMA), TXN_KEY)


def _changelog_job(spark: SparkSession, tables_dir: str, key: str, name: str) -> DataFrame:
    spec = SPECS[key]
    run, stream = replay(spark, tables_dir, name)
    q = jobs.start_changelog(jobs.detail(jobs.transactions(stream)), spec, f"{run}/changelog",
                             f"{run}/chk/{key}", AVAILABLE_NOW, name,
                             state_partitions=STATE_PARTITIONS)
    q.awaitTermination()
    return final_totals(spark, f"{run}/changelog", spec)


def year_count_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of sales by year with a per-batch changelog; returns the final totals."""
    return _changelog_job(spark, tables_dir, "year", "year_count_changelog_stream")


def country_count_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of sales by nationality with a per-batch changelog."""
    return _changelog_job(spark, tables_dir, "country", "country_count_changelog_stream")


def card_type_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of sales by chosen card type."""
    return _changelog_job(spark, tables_dir, "card_count", "card_type_count_stream")


def card_type_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exact sales total by chosen card type."""
    return _changelog_job(spark, tables_dir, "card_sales", "card_type_sales_stream")


def year_country_sales_console_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sales by year and nationality, printed in full each batch; returns the final totals."""
    spec = SPECS["year_country"]
    run, stream = replay(spark, tables_dir, "console")
    q = jobs.start_console(jobs.detail(jobs.transactions(stream)), spec, f"{run}/chk/console",
                           f"{run}/changelog", AVAILABLE_NOW, "year_country_sales_console_stream",
                           state_partitions=STATE_PARTITIONS)
    q.awaitTermination()
    return final_totals(spark, f"{run}/changelog", spec)


def available_now_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic in micro-batches, stop, run again from the checkpoint; return the totals."""
    spec = SPECS["year_country"]
    run, stream = replay(spark, tables_dir, "backfill")
    for _ in range(2):
        q = jobs.start_changelog(jobs.detail(jobs.transactions(stream)), spec,
                                 f"{run}/changelog", f"{run}/chk/backfill", AVAILABLE_NOW,
                                 state_partitions=STATE_PARTITIONS)
        q.awaitTermination()
    return final_totals(spark, f"{run}/changelog", spec)


def restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the yearly count after the first half of the topic, resume from the checkpoint.

    The second run continues the batch ids of the first, so the changelog's
    newest row per year is the true running total.
    """
    spec = SPECS["year"]
    run = new_run_dir(spark, "restart")
    records = topic(spark, tables_dir)
    slices = offset_slices(records, SLICES)
    half = len(slices) // 2
    for first, part in ((0, slices[:half]), (half, slices[half:])):
        files = publish_slices(records, part, f"{run}/landing", first)
        stream = replay_stream(spark, f"{run}/landing", files)
        q = jobs.start_changelog(jobs.detail(jobs.transactions(stream)), spec,
                                 f"{run}/changelog", f"{run}/chk/year", AVAILABLE_NOW,
                                 state_partitions=STATE_PARTITIONS)
        q.awaitTermination()
    return final_count_state(spark, f"{run}/chk/year", ["tran_year"], "tran_year_count")


def all_queries_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the archive, detail store and five running aggregates from one stream definition.

    Each is a named query with its own checkpoint; all are awaited and, if
    one fails, the rest are stopped.  Returns, per query, the transaction
    rows it processed and whether it ended without error.
    """
    run, stream = replay(spark, tables_dir, "fan_out")
    names = {"archive": "archive_transactions_stream", "detail": "detail_store_upsert_stream",
             aggregates.YEAR_COUNT.name: "year_count_changelog_stream",
             aggregates.COUNTRY_COUNT.name: "country_count_changelog_stream",
             aggregates.CARD_COUNT.name: "card_type_count_stream",
             aggregates.CARD_SALES.name: "card_type_sales_stream",
             "console": "year_country_sales_console_stream"}
    stores = {name: f"{run}/{name}" for name in names if name != "archive"}
    with recorded_metrics(spark, f"{run}/metrics"):
        ok = jobs.await_all(spark, jobs.start_all(stream, f"{run}/archive", stores, f"{run}/chk",
                                                  AVAILABLE_NOW, STATE_PARTITIONS))
    ended = spark.createDataFrame([(q, names[q], done) for q, done in ok.items()],
                                  "query string, query_name string, succeeded boolean")
    rows = (read_metrics(spark, f"{run}/metrics", f"{jobs.ROWS_METRIC} bigint")
            .groupBy(F.col("query_name").alias("query"))
            .agg(F.sum(jobs.ROWS_METRIC).alias("rows_processed")))
    return ended.join(rows, "query", "left").select(
        "query_name", F.coalesce("rows_processed", F.lit(0)).alias("rows_processed"), "succeeded")


def run_application(spark: SparkSession, records: DataFrame, run: str,
                    stores: dict[str, jobs.Store] | None = None,
                    readers: dict[str, Callable[[], DataFrame]] | None = None,
                    trigger: str = jobs.DEFAULT_TRIGGER) -> DataFrame:
    """Feed the archive and all stores from one record stream; report what each one holds.

    ``records`` is the live topic (``kafka_stream``) or a replay of it.  The
    stores are detail, year_changelog, country_changelog and console.  Each is
    a folder under ``run``, unless ``stores`` names a batch writer for it and
    ``readers`` a function that reads it back.  Changelogs are read with their
    ``batch_id``.  Blocks until the queries end; one that fails stops the rest
    and raises an error.

    Returns one row per sink: its number of keys, and its total amount or, for a
    changelog, the sum of each key's latest count.
    """
    specs = {"year_changelog": SPECS["year"], "country_changelog": SPECS["country"],
             "console": SPECS["year_country"]}
    targets = {name: f"{run}/{name}" for name in ("detail", *specs)} | (stores or {})
    named = {specs[n].name if n.endswith("changelog") else n: s for n, s in targets.items()}
    ended = jobs.await_all(spark, jobs.start_all(records, f"{run}/archive", named, f"{run}/chk",
                                                 trigger, STATE_PARTITIONS))
    if not all(ended.values()):
        raise RuntimeError(f"failed: {', '.join(q for q, ok in ended.items() if not ok)}")

    def stored(name: str, schema: T.StructType) -> DataFrame:
        read = (readers or {}).get(name)
        return read() if read else read_store(spark, targets[name], schema)

    def summary(name: str, rows: DataFrame, total: Column) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("keys"), total.cast("double").alias("total")).select(
            F.lit(name).alias("sink"), "keys", "total")

    sales = money_sum(F.col("tran_amount"))
    detail_rows = stored("detail", DETAIL_ROW_SCHEMA)
    if "batch_id" in detail_rows.columns:
        detail_rows = upserted(detail_rows, TXN_KEY)
    out = summary("archive", read_archive(spark, f"{run}/archive"), sales).unionByName(
        summary("detail", detail_rows, sales))
    for name, spec in specs.items():
        latest = changelog.latest_batch_per_key(
            stored(name, _output_schema(spec)), list(spec.keys), spec.output)
        value = F.col(spec.output)
        out = out.unionByName(summary(name, latest, money_sum(value) if name == "console" else F.sum(value)))
    return out


def live_topic_to_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole application over a replay of the topic and read every store back."""
    run, stream = replay(spark, tables_dir, "application")
    return run_application(spark, stream, run, trigger=AVAILABLE_NOW)


def replay_batch_idempotent(spark: SparkSession, tables_dir: str,
                            replayed: tuple[int, ...] = (0, 2)) -> DataFrame:
    """Hand some batch ids to the writers twice; show each store holds every batch once."""
    run, stream = replay(spark, tables_dir, "replay")
    txns = jobs.transactions(stream)
    details = jobs.detail(txns)
    qs = [
        jobs.start_detail_store(txns, f"{run}/detail", f"{run}/chk/detail", AVAILABLE_NOW,
                                replay=replayed),
        jobs.start_changelog(details, SPECS["year"], f"{run}/year", f"{run}/chk/year",
                             AVAILABLE_NOW, replay=replayed, state_partitions=STATE_PARTITIONS),
        jobs.start_changelog(details, SPECS["country"], f"{run}/country", f"{run}/chk/country",
                             AVAILABLE_NOW, replay=replayed, state_partitions=STATE_PARTITIONS),
    ]
    jobs.await_all(spark, qs)
    detail_store = read_store(spark, f"{run}/detail", DETAIL_ROW_SCHEMA)
    year = read_store(spark, f"{run}/year", _output_schema(SPECS["year"]))
    country = read_store(spark, f"{run}/country", _output_schema(SPECS["country"]))

    def summary(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct(F.struct(*keys)).alias("distinct_keys")).select(
            F.lit(name).alias("store"), "row_count", "distinct_keys")

    return (summary("detail", detail_store, TXN_KEY)
            .unionByName(summary("year_changelog", year, ["batch_id", "tran_year"]))
            .unionByName(summary("country_changelog", country, ["batch_id", "nationality"])))


def sink_agreement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the archive, the detail store and the yearly running count built from one stream.

    The final running count is read from the aggregate's state store in its
    checkpoint, independently of the changelog it wrote.
    """
    run, stream = replay(spark, tables_dir, "agreement")
    txns = jobs.transactions(stream)
    qs = [
        jobs.start_archive(txns, f"{run}/archive", f"{run}/chk/archive", None, AVAILABLE_NOW),
        jobs.start_detail_store(txns, f"{run}/detail", f"{run}/chk/detail", AVAILABLE_NOW),
        jobs.start_changelog(jobs.detail(txns), SPECS["year"], f"{run}/year", f"{run}/chk/year",
                             AVAILABLE_NOW, state_partitions=STATE_PARTITIONS),
    ]
    jobs.await_all(spark, qs)
    archived = read_archive(spark, f"{run}/archive").select(*TXN_KEY, *DETAIL_COLUMNS)
    stored = upserted(read_store(spark, f"{run}/detail", DETAIL_ROW_SCHEMA), TXN_KEY)
    year_log = read_store(spark, f"{run}/year", _output_schema(SPECS["year"]))
    final = final_count_state(spark, f"{run}/chk/year", ["tran_year"], "tran_year_count")
    return agreement(archived, stored, year_log, final)


def agreement(archived: DataFrame, stored: DataFrame, year_log: DataFrame,
              final: DataFrame) -> DataFrame:
    """Mismatch counts between archive rows, detail rows, the yearly changelog and final state."""
    a = archived.select(*TXN_KEY, F.struct(*DETAIL_COLUMNS).alias("a"))
    d = stored.select(*TXN_KEY, F.struct(*DETAIL_COLUMNS).alias("d"))
    rows_off = (a.join(d, TXN_KEY, "full_outer")
                .where(F.col("a").isNull() | F.col("d").isNull() | ~F.col("a").eqNullSafe(F.col("d")))
                .agg(F.count(F.lit(1)).alias("n")))
    final = final.select(F.col("tran_year").alias("y"), F.col("tran_year_count").alias("final"))

    def differing(counts: DataFrame, column: str) -> DataFrame:
        joined = counts.join(final, counts["tran_year"].eqNullSafe(final["y"]), "full_outer")
        return (joined.where(~F.col(column).eqNullSafe(F.col("final")))
                .agg(F.count(F.lit(1)).alias("n")))

    year_of = F.substring("tran_date", 1, 4).try_cast("int")
    from_detail = (stored.groupBy(year_of.alias("tran_year"))
                   .agg(F.count("tran_amount").alias("from_detail")))
    latest = changelog.latest_batch_per_key(year_log, ["tran_year"], "tran_year_count")
    checks = [("archive_vs_detail_rows", rows_off),
              ("detail_vs_year_count", differing(from_detail, "from_detail")),
              ("changelog_latest_vs_final", differing(latest, "tran_year_count"))]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.col("n").alias("mismatches"))
        out = row if out is None else out.unionByName(row)
    return out


def all_aggregates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five running aggregates from one streaming query, as one tagged table.

    The final totals of each aggregate are read from its changelog (newest
    batch per group) and tagged as in the one-pass batch job.
    """
    run, stream = replay(spark, tables_dir, "all_aggregates")
    stores = {spec.name: f"{run}/{spec.name}" for spec in aggregates.ALL_AGGREGATES}
    q = jobs.start_all_aggregates(jobs.detail(jobs.transactions(stream)), stores,
                                  f"{run}/chk/all", AVAILABLE_NOW, "all_aggregates_stream",
                                  state_partitions=STATE_PARTITIONS)
    q.awaitTermination()
    finals = {spec.name: final_totals(spark, stores[spec.name], spec)
              for spec in aggregates.ALL_AGGREGATES}
    return aggregates.tagged(finals)


def _refresh_serving(df: DataFrame, batch_id: int, run: str) -> None:
    """After a batch: store both changelogs, then fold the changes into the serving table."""
    spark = df.sparkSession
    df.persist()
    try:
        year = df.where(F.col("gid") == 1).select(
            "tran_year", F.col("n_amount").alias("tran_year_count"))
        country = df.where(F.col("gid") == 2).select(
            "nationality", F.col("n_country").alias("tran_country_count"))
        write_batch(year, batch_id, f"{run}/year_changelog")
        write_batch(country, batch_id, f"{run}/country_changelog")
        changes = year.select(F.lit("year").alias("panel"), "tran_year",
                              F.lit(None).cast("string").alias("nationality"),
                              F.col("tran_year_count").alias("value")).unionByName(
            country.select(F.lit("country").alias("panel"), F.lit(None).cast("int").alias("tran_year"),
                           "nationality", F.col("tran_country_count").alias("value")))
        changes = changes.withColumn("as_of_batch_id", F.lit(batch_id).cast("bigint"))
        # The newest earlier version; a batch that runs again passes over its own.
        earlier = [int(n.split("=", 1)[1]) for n in list_children(spark, f"{run}/serving")
                   if n.startswith("batch_id=")]
        previous = max((n for n in earlier if n < batch_id), default=None)
        if previous is not None:
            prior = spark.read.schema(SERVING_SCHEMA).parquet(f"{run}/serving/batch_id={previous}")
            rows = prior.unionByName(changes)
        elif batch_id > 0:
            raise RuntimeError(f"no serving version before batch {batch_id}")
        else:
            rows = changes
        keys = ["panel", "tran_year", "nationality"]
        served = rows.groupBy(*keys).agg(
            F.max_by(F.col("value"), F.col("as_of_batch_id")).alias("value")).withColumn(
            "as_of_batch_id", F.lit(batch_id).cast("bigint"))
        served.write.mode("overwrite").parquet(f"{run}/serving/batch_id={batch_id}")
    finally:
        df.unpersist()


SERVING_SCHEMA = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("tran_year", T.IntegerType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("as_of_batch_id", T.LongType()),
])


def serve_after_each_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep yearly and country counts in one running aggregate and refresh serving per batch.

    One grouping-sets aggregate holds both counts in one state store; after
    every micro-batch the changed totals are appended to both changelogs and
    folded into the previous serving table, stamped with the batch id, so
    serving never lags by more than one batch and never rescans history.
    """
    run, stream = replay(spark, tables_dir, "serving")
    details = jobs.detail(jobs.transactions(stream))
    both = details.groupingSets(
        [[F.col("tran_year")], [F.col("nationality")]], F.col("tran_year"), F.col("nationality")
    ).agg(F.grouping_id(F.col("tran_year"), F.col("nationality")).alias("gid"),
          F.count("tran_amount").alias("n_amount"),
          F.count("nationality").alias("n_country"))
    q = (both.writeStream.outputMode("update").option("checkpointLocation", f"{run}/chk/serving")
         .foreachBatch(lambda df, bid: _refresh_serving(df, bid, run)))
    q = jobs.with_trigger(q, AVAILABLE_NOW).start()
    q.awaitTermination()
    versions = [n for n in list_children(spark, f"{run}/serving") if n.startswith("batch_id=")]
    if not versions:
        return spark.createDataFrame([], SERVING_SCHEMA)
    last = max(int(n.split("=", 1)[1]) for n in versions)
    return spark.read.schema(SERVING_SCHEMA).parquet(f"{run}/serving/batch_id={last}")


def dedup_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream transactions while dropping producer re-deliveries (same key and payload bytes).

    One query stores all transactions, another the first record of each
    delivery as it changes.  The result is the transactions of those records.
    """
    run, stream = replay(spark, tables_dir, "dedup")
    return run_dedup(spark, stream, run)


def run_dedup(spark: SparkSession, stream: DataFrame, run: str) -> DataFrame:
    """Drain the stream from its checkpoints under ``run`` and return what the stores hold."""
    rows = jobs.detail(jobs.transactions(stream)).select(*TXN_KEY, "tran_year", "tran_amount")
    schema = T.StructType(IDENTITY_SCHEMA.fields + [T.StructField("tran_year", T.IntegerType()),
                                                    T.StructField("tran_amount", T.DoubleType())])
    queries = []
    for name, df, mode in (("rows", rows, "append"), ("firsts", first_deliveries(stream), "update")):
        writer = (df.writeStream.outputMode(mode).option("checkpointLocation", f"{run}/chk/{name}")
                  .foreachBatch(lambda batch, n, store=f"{run}/{name}": write_batch(batch, n, store)))
        queries.append(jobs.with_trigger(writer, AVAILABLE_NOW).start())
    for query in queries:
        query.awaitTermination()
    firsts = first_records(read_store(spark, f"{run}/firsts", T.DataType.fromDDL(FIRSTS_SCHEMA)))
    return (read_store(spark, f"{run}/rows", schema).drop("batch_id")
            .join(firsts, ["topic", "partition", "offset"], "left_semi"))


def windowed_counts_with_watermark(spark: SparkSession, tables_dir: str,
                                   delay: str = "10 minutes") -> DataFrame:
    """Final per-minute transaction counts, emitted once the watermark passes each window.

    Records later than the watermark are dropped by design: a window's count
    is final when written.
    """
    run, stream = replay(spark, tables_dir, "windowed")
    details = jobs.detail(jobs.transactions(stream, [*RECORD_KEY, "timestamp"]),
                          [*RECORD_KEY, "timestamp"])
    counts = (details.withWatermark("timestamp", delay)
              .groupBy(F.window("timestamp", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count("tran_amount").alias("amount_rows"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "transactions", "amount_rows"))
    q = (counts.writeStream.format("parquet").outputMode("append")
         .option("path", f"{run}/out").option("checkpointLocation", f"{run}/chk/windowed"))
    jobs.with_trigger(q, AVAILABLE_NOW).start().awaitTermination()
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("transactions", T.LongType()),
                           T.StructField("amount_rows", T.LongType())])
    return spark.read.schema(schema).parquet(f"{run}/out")


def fraud_score_stream(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score every streamed transaction with the saved fraud model and flag high-risk ones.

    The model is trained and saved first from the reviewed transactions.
    """
    run, stream = replay(spark, tables_dir, "fraud_score")
    fraud_model_train(spark, tables_dir, f"{run}/model")
    model = PipelineModel.load(f"{run}/model")
    keep = [*RECORD_KEY, "timestamp", "key"]
    parsed = jobs.parsed_records(stream, keep).withColumn("n_users", F.size("msg.results"))
    flat = ingest.flatten_users(ingest.explode_users(parsed, [*keep, "n_users"]),
                                [*keep, "n_users"])
    scored = fraud.score(model, fraud.transaction_features(flat)).select(
        *TXN_KEY, "score", (F.col("score") >= F.lit(threshold)).alias("high_risk"))
    q = (scored.writeStream.format("parquet").outputMode("append")
         .option("path", f"{run}/scores").option("checkpointLocation", f"{run}/chk/scores"))
    jobs.with_trigger(q, AVAILABLE_NOW).start().awaitTermination()
    schema = T.StructType(IDENTITY_SCHEMA.fields + [T.StructField("score", T.DoubleType()),
                                                    T.StructField("high_risk", T.BooleanType())])
    return spark.read.schema(schema).parquet(f"{run}/scores")
