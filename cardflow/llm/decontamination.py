"""Benchmark decontamination: benchmark passages found in documents, exactly.

A benchmark item is cut into windows of ten consecutive words; a shorter item
is one window.  A document that holds a window word for word holds every
shingle (run of three words) of it, so one of them is enough to find all
candidates:

1. One scan of the documents keeps the places of all benchmark shingles, each
   with the words that follow.  Documents themselves are never shuffled.
2. The places give each shingle's count over all documents.  A window's
   shingles are ordered by rarity.  For full containment the necessary prefix
   is one shingle long: the rarest.
3. Places are joined with these prefixes.  A match fixes where the window would
   begin (position) and end (length), and both must lie in the document.
4. The document's words from there on are compared with the window.

Everything is built-in SQL functions.  The scan looks shingles up in a
broadcast table of at most MAX_BROADCAST_ROWS rows; a larger benchmark is
looked up in blocks of that size, one scan each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.text import SEPARATOR_PATTERN, UPPER, row_key, unused_name
from cardflow.session import write_once
from cardflow.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_BROADCAST_ROWS = 2_000_000

# Letters other than A-Z that lower() would change too.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z only) words of the whole text; null has none."""
    lower = F.when(text.rlike(OTHER_CAPITALS), F.translate(text, UPPER, UPPER.lower())
                   ).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATOR_PATTERN), "")


def shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at`` (from 0)."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, window): the distinct windows of each item as word arrays."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    return words.select("item_id", F.explode(F.transform(
        starts, lambda s: F.slice("words", s, WINDOW_WORDS))).alias("window")).distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """(window, size, offset, shingle) for every shingle of every distinct window."""
    parts = []
    for size in range(1, SHINGLE_WORDS + 1):
        whole = F.size("window") == size if size < SHINGLE_WORDS else F.size("window") >= size
        parts.append(windows.select("window").where(whole).distinct().select(
            "window", F.lit(size).alias("size"),
            F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
            .withColumn("shingle", shingle(F.col("window"), F.col("offset"), size)))
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def shingle_places(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """One row per place of a wanted shingle, and one for the start of each document.

    Columns: doc (see ``row_key``), n_words, at, shingle (null where it's only
    the start), and ahead, the next WINDOW_WORDS words.
    """
    words = docs.select(row_key().alias("doc"), words_of(F.col("text")).alias("words"))
    # The outer form keeps empty documents, and keeps Spark from splitting texts twice.
    spread = words.select("doc", "words", F.posexplode_outer("words").alias("at", "word"))
    keyed = spread.withColumn("key", shingle(F.col("words"), F.col("at"), size))
    found = keyed.join(F.broadcast(wanted.select("shingle").distinct()),
                       F.col("key") == F.col("shingle"), "left")
    return found.where("shingle is not null or at is null or at = 0").select(
        "doc", F.size("words").alias("n_words"), F.coalesce("at", F.lit(0)).alias("at"),
        "shingle", F.when(F.col("shingle").isNotNull(), F.slice(
            "words", F.col("at") + 1, WINDOW_WORDS)).alias("ahead"))


def find_windows(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc, n_words) of every document, and every (doc, start, window) occurrence."""
    shingles = write_once(window_shingles(windows), "decontamination")
    wanted = {r["size"]: r["n"] for r in shingles.groupBy("size").agg(
        F.countDistinct("shingle").alias("n")).collect()} or {SHINGLE_WORDS: 1}
    places = None
    for size, count in sorted(wanted.items()):
        blocks = -(-count // MAX_BROADCAST_ROWS)
        for block in range(blocks):
            part = shingle_places(docs, shingles.where(
                (F.col("size") == size) & (F.pmod("shingle", F.lit(blocks)) == block)), size)
            part = part.withColumn("size", F.lit(size)).withColumn("first", F.lit(places is None))
            places = part if places is None else places.unionAll(part)
    places = write_once(places, "decontamination")
    lengths = places.where("first and at = 0").select("doc", "n_words")
    found = places.where("shingle is not null")

    counts = found.groupBy("size", "shingle").agg(F.count("*").alias("count"))
    prefixes = (shingles.join(counts, ["size", "shingle"])
                .groupBy("window").agg(F.min(F.struct("count", "size", "shingle", "offset")).alias("p"))
                .select("window", "p.size", "p.shingle", "p.offset"))
    candidates = (found.join(prefixes, ["size", "shingle"])
                  .withColumn("start", F.col("at") - F.col("offset"))
                  .where("start >= 0 and start + size(window) <= n_words")
                  .select("doc", "size", "start", "window"))
    # A window's first shingle was found as well, so its place has the words to compare.
    # Repeated rows have equal places, of which one is enough.
    begins = (found.groupBy("doc", "size", F.col("at").alias("start"))
              .agg(F.first("ahead").alias("ahead")))
    hits = (candidates.join(begins, ["doc", "size", "start"])
            .where("slice(ahead, 1, size(window)) = window").select("doc", "start", "window"))
    return lengths, hits


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, words inside any window (n_hit), and the items' ids.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Texts without
    words, null included, neither hit nor are hit.  Rows without an id, repeated
    rows, and different texts under one id are each judged by their own text.
    An item without an id hits, but isn't listed.
    """
    return contaminated_rows(docs, items).select("doc.doc_id", "n_words", "n_hit", "items")


def contaminated_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The same with column doc (see ``row_key``) in place of doc_id."""
    windows = write_once(item_windows(items), "decontamination")
    lengths, hits = find_windows(docs, windows)
    hits = write_once(hits, "decontamination")
    covered = (hits.select("doc", F.explode(F.expr("sequence(start, start + size(window) - 1)"))
                           .alias("at")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit")))
    found = (hits.select("doc", "window").distinct().join(windows, "window")
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string")))
                                    .alias("items")))
    return (lengths.join(covered, "doc", "left").join(found, "doc", "left")
            .select("doc", F.col("n_words").cast("bigint").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_contamination(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, all columns kept."""
    name = unused_name(docs, "hit_row")
    hit = contaminated_rows(docs, items).where("n_hit > 0").select(F.col("doc").alias(name))
    return docs.withColumn(name, row_key()).join(hit, name, "left_anti").drop(name)
