"""Fixed phrases: words that stand together far more often than chance would have it.

Runs of two and three words are counted in counting quotient filters.  A word's
id is a 64-bit hash, checked to differ between all words of the corpus.  The ids
of a run are permuted invertibly, and the first number's upper bits, the
quotient, are kept only as a place in a bitmap.  The rest, the remainder, is
stored in full.  A filter therefore loses nothing: it is an exact count of every
run in a fraction of the space.

1. Each task counts words and pairs in blocks of text.  A block's filter is cut
   into shards by quotient, and the sorted filters of a shard are merged.
2. The quotients of frequent pairs make a bitmap of fixed size.  A run of three
   words can only be frequent if both its pairs are, so the second scan counts
   just those where both are marked.  Marks too many cost time, not exactness.
3. Everything after that is a join of frequent runs with their parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.word_blocks import BLOCK_BYTES, blocks, mix, number_words
from cardflow.session import write_once
from cardflow.sources.tables import read_table

MIN_COUNT = 10
MAX_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
MARK_BITS = 26  # the bitmap of frequent pairs takes 8 MB
# To bound a task's memory, words are numbered in so many bytes of text at a time, keys
# are made for so many runs, and so many filters are unpacked.
PART_BYTES = 2 << 20
RUNS_AT_ONCE = 1 << 17
FILTERS_AT_ONCE = 8

# Characters that end a piece become a full stop, a tab becomes a space.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TRANSLATION = bytes.maketrans(_ENDS + b"\t", b"." * len(_ENDS) + b" ")

FILTER = ("lang string, size int, shard int, bits int, occupied binary, run_ends binary, "
          "remainders binary, counts binary, large_counts binary")
BLOCK_SCHEMA = FILTER + ", word binary, id long, n long"
RUNS = "lang string, ids array<long>, a long, slot long"


def permute(ids: np.ndarray) -> np.ndarray:
    """Blend the later ids (columns) into the first; doing it twice gives the ids back."""
    blend = np.zeros(len(ids), np.uint64)
    for column in range(ids.shape[1] - 1, 0, -1):
        blend = mix(ids[:, column] + blend * np.uint64(3))
    out = ids.copy()
    out[:, 0] ^= blend
    return out


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``keys`` in sorted order, and how often each occurs."""
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    if counts is None:
        return keys[starts], np.diff(np.append(starts, len(keys)))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def pack_filter(keys: np.ndarray, counts: np.ndarray, shard: int, shard_bits: int) -> dict:
    """The quotient filter of sorted different keys whose upper bits all name ``shard``."""
    # As many quotients as keys, rounded so that remainders take whole bytes.
    used = 8 * min(4, -(-(shard_bits + max(len(keys), 1).bit_length() - 1) // 8) or 1)
    slots = (keys[:, 0] >> np.uint64(64 - used)).astype(np.int64) - (shard << used - shard_bits)
    occupied = np.zeros(1 << used - shard_bits, bool)
    occupied[slots] = True
    first = np.ascontiguousarray(keys[:, 0].astype(">u8")).view(np.uint8).reshape(-1, 8)
    rest = np.ascontiguousarray(keys[:, 1:]).view(np.uint8).reshape(len(keys), -1)
    return {"bits": used, "occupied": np.packbits(occupied).tobytes(),
            "run_ends": np.packbits(np.append(slots[1:] != slots[:-1], True)).tobytes(),
            "remainders": np.hstack([first[:, used // 8:], rest]).tobytes(),
            "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(),
            "large_counts": counts[counts >= 255].astype("<i8").tobytes()}


def unpack_filter(row: dict, size: int, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that ``pack_filter`` was given."""
    counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["large_counts"], "<i8")
    used, n = row["bits"], len(counts)
    ends = np.unpackbits(np.frombuffer(row["run_ends"], np.uint8))[:n].astype(np.int64)
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8)))
    quotients = (slots[np.cumsum(ends) - ends] + (shard << used - shard_bits)).astype(np.uint64)
    rest = np.frombuffer(row["remainders"], np.uint8).reshape(n, -1)
    first = np.zeros((n, 8), np.uint8)
    first[:, used // 8:] = rest[:, :8 - used // 8]
    keys = np.empty((n, size), np.uint64)
    keys[:, 0] = first.view(">u8")[:, 0] | quotients << np.uint64(64 - used)
    keys[:, 1:] = np.ascontiguousarray(rest[:, 8 - used // 8:]).view(np.uint64)
    return keys, counts


def word_ids(texts: list[bytes], seed: int) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Word numbers of all pieces in order, which of them are words, the words, and their ids."""
    # A piece's end stands as a word of its own, which no real word can equal.
    numbers, _, words = number_words(
        [t.lower().translate(_TRANSLATION).replace(b".", b" . ") + b" ." for t in texts])
    ids = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    end = words.index(b".")
    return numbers, numbers != end, words, ids


def run_starts(inside: np.ndarray, size: int) -> np.ndarray:
    """Where the runs of ``size`` words begin that no piece's end interrupts."""
    n = max(len(inside) - size + 1, 0)
    return np.flatnonzero(np.logical_and.reduce([inside[i:n + i] for i in range(size)]))


def runs_at(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Permuted keys of the runs of ``size`` words that begin at ``starts``."""
    keys = np.empty((len(starts), size), np.uint64)
    for at in range(0, len(starts), RUNS_AT_ONCE):
        part = starts[at:at + RUNS_AT_ONCE]
        keys[at:at + RUNS_AT_ONCE] = permute(np.column_stack([ids[part + i] for i in range(size)]))
    return keys


def marked_starts(ids: np.ndarray, inside: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where the runs of three words begin whose pairs are both marked."""
    # A pair keeps the place of its first word.
    marked = np.zeros(len(ids) + 1, bool)
    pairs = run_starts(inside, 2)
    for at in range(0, len(pairs), RUNS_AT_ONCE):
        part = pairs[at:at + RUNS_AT_ONCE]
        marked[part] = is_marked(marks, runs_at(ids, part, 2))
    return np.flatnonzero(marked[:-1] & marked[1:])


def block_filters(keys: np.ndarray, lang: str, shard_bits: int) -> Iterator[dict]:
    """The block's runs as one filter per shard; each shard's keys are sorted on their own."""
    shards = (keys[:, 0] >> np.uint64(64 - shard_bits)).astype(np.uint16 if shard_bits <= 16 else np.uint32)
    ends = np.cumsum(np.bincount(shards, minlength=1 << shard_bits))
    order = np.argsort(shards, kind="stable")
    for shard, places in enumerate(np.split(order, ends[:-1])):
        if len(places):
            yield {"lang": lang, "size": keys.shape[1], "shard": shard,
                   **pack_filter(*count_keys(keys[places]), shard, shard_bits)}


def count_runs(docs: DataFrame, shard_bits: int, seed: int, marks=None) -> DataFrame:
    """Rows of BLOCK_SCHEMA: filters of pairs, and counts of words.

    With ``marks``, a broadcast bitmap of frequent pairs, it's filters of runs
    of three words whose pairs are both marked.
    """
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("shard", pa.int32()),
                        ("bits", pa.int32()), *[(c, pa.binary()) for c in (
                            "occupied", "run_ends", "remainders", "counts", "large_counts", "word")],
                        ("id", pa.int64()), ("n", pa.int64())])

    def counted(lang: str, words: list[pa.Table], runs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if words:
            # A word may stand in several parts of the block.
            table = pa.concat_tables(words).group_by(["word", "id"], use_threads=False).aggregate([("n", "sum")])
            table = table.rename_columns(["word", "id", "n"]).append_column(
                "lang", pa.array([lang] * len(table), pa.string()))
            yield from pa.table({f.name: table[f.name] if f.name in table.column_names
                                 else pa.nulls(len(table), f.type) for f in schema}, schema).to_batches(100_000)
            del table
            words.clear()
        keys, end = np.empty((sum(map(len, runs)), runs[0].shape[1]), np.uint64), 0
        while runs:  # each part is let go as soon as it's copied
            part = runs.pop()
            keys[end:end + len(part)] = part
            end += len(part)
        if len(keys):
            filters = pa.Table.from_pylist(list(block_filters(keys, lang, shard_bits)), schema)
            del keys
            yield from filters.to_batches()
            del filters
        # Otherwise Arrow keeps what it no longer needs, and a worker grows with every block.
        pa.default_memory_pool().release_unused()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, runs = 0, defaultdict(list), defaultdict(list)
        for rows, texts in blocks(batches, limit=PART_BYTES):
            langs = rows.column(0).to_pylist()
            for lang in set(langs):
                numbers, inside, found, ids = word_ids(
                    [t for t, x in zip(texts, langs) if x == lang], seed)
                in_order = ids[numbers]
                if marks is None:
                    n = np.bincount(numbers[inside], minlength=len(found))
                    seen = np.flatnonzero(n)
                    words[lang].append(pa.table({"word": pa.array([found[i] for i in seen], pa.binary()),
                                                 "id": ids[seen].view(np.int64), "n": n[seen]}))
                    runs[lang].append(runs_at(in_order, run_starts(inside, 2), 2))
                else:
                    runs[lang].append(runs_at(in_order, marked_starts(in_order, inside, marks.value), 3))
            held += sum(map(len, texts))
            if held >= BLOCK_BYTES:
                for lang in list(runs):
                    yield from counted(lang, words.pop(lang, []), runs.pop(lang))
                held = 0
        for lang in list(runs):
            yield from counted(lang, words.pop(lang, []), runs.pop(lang))

    return docs.select("lang", "text").mapInArrow(count, BLOCK_SCHEMA)


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys[:, 0] >> np.uint64(64 - MARK_BITS)
    return (marks[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)) == 1


def frequent_runs(filters: DataFrame, shard_bits: int, min_count: int) -> DataFrame:
    """Merge the filters of each shard: (lang, ids, a, slot) of runs with enough occurrences."""

    def merge(group: pa.Table) -> pa.Table:
        lang, size, shard = (group[c][0].as_py() for c in ("lang", "size", "shard"))
        keys, counts = map(np.concatenate, zip(*[
            unpack_filter(row, size, shard, shard_bits)
            for batch in group.to_batches(FILTERS_AT_ONCE) for row in batch.to_pylist()]))
        keys, counts = count_keys(keys, counts)
        keys, counts = keys[counts >= min_count], counts[counts >= min_count]
        ids = permute(keys).view(np.int64)
        pa.default_memory_pool().release_unused()
        return pa.table({
            "lang": pa.array([lang] * len(ids), pa.string()),
            "ids": pa.array(list(ids), pa.list_(pa.int64())), "a": pa.array(counts, pa.int64()),
            "slot": pa.array((keys[:, 0] >> np.uint64(64 - MARK_BITS)).astype(np.int64))})

    return filters.groupBy("lang", "size", "shard").applyInArrow(merge, RUNS)


def mark_pairs(pairs: DataFrame) -> np.ndarray:
    """The bitmap of frequent pairs by quotient; its size doesn't depend on their number."""
    rows = pairs.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.int64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marks.view(np.uint64)


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exactly, for counts below 10^15."""
    wide = [x.cast("decimal(15,0)") for x in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"),
                           wide[1] * wide[2])


def collocations(docs: DataFrame, min_count: int = MIN_COUNT,
                 per_language: int = MAX_PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of two and three words of each language, by rank.

    ``docs`` has text and lang.  Columns: lang, rank, phrase, a (its count), l and
    r (counts of the parts at its weakest cut), n (all words of the language) and
    score, floor(1000000 * a * a / (l * r)).  A phrase that mostly occurs inside a
    longer one is left out.  A null text is empty, a null lang is "und".  Repeated
    rows count each time, as the copies of a text that they are; other columns
    don't matter.  Without any words the result has no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(1, (size // BLOCK_BYTES).bit_length())
    seed = 0
    while True:
        counted = write_once(count_runs(docs, shard_bits, seed), "phrases")
        words = write_once(counted.where("word is not null").groupBy("lang", "id").agg(
            F.sum("n").alias("n"), F.min("word").alias("word"), F.max("word").alias("other")), "phrases")
        if words.where("word <> other").isEmpty():
            break
        seed += 1  # two words share an id: take other ids
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = write_once(words.where(F.col("n") >= min_count).select(
        "lang", "id", F.col("n").alias("f"), F.col("word").cast("string").alias("word")), "phrases")
    pairs = write_once(frequent_runs(counted.where("size = 2"), shard_bits, min_count), "phrases")
    marks = spark.sparkContext.broadcast(mark_pairs(pairs))
    triples = write_once(frequent_runs(count_runs(docs, shard_bits, seed, marks), shard_bits, min_count),
                         "phrases")
    return ranked_phrases(words, pairs, triples, totals, per_language)


def ranked_phrases(words: DataFrame, pairs: DataFrame, triples: DataFrame, totals: DataFrame,
                   per_language: int) -> DataFrame:
    """Score frequent runs at their weakest cut, drop parts of longer phrases and rank the rest."""

    def word(place: int) -> DataFrame:
        return words.select("lang", F.col("id").alias(f"w{place}"), F.col("f").alias(f"f{place}"),
                            F.col("word").alias(f"t{place}"))

    def ids(runs: DataFrame, size: int) -> DataFrame:
        return runs.select("lang", "a", *[F.col("ids")[i].alias(f"w{i + 1}") for i in range(size)])

    two, three = ids(pairs, 2), ids(triples, 3)
    for place in (1, 2):
        two = two.join(word(place), ["lang", f"w{place}"])
    two = write_once(two, "phrases")
    # A pair inside a longer phrase is dropped where that phrase makes up half of it.
    inside = three.select("lang", "w1", "w2", "a").unionAll(three.select("lang", "w2", "w3", "a"))
    longest = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    free = (two.join(longest, ["lang", "w1", "w2"], "left")
            .where("longer is null or 100 * longer < 50 * a")
            .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a",
                    F.col("f1").alias("l"), F.col("f2").alias("r"))
            .withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r"))))

    head = two.select("lang", "w1", "w2", F.col("a").alias("f12"), "f1", "t1", "t2")
    tail = two.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                      F.col("a").alias("f23"), F.col("f2").alias("f3"), F.col("t2").alias("t3"))
    joined = three.join(head, ["lang", "w1", "w2"]).join(tail, ["lang", "w2", "w3"])

    def cut(place: int, left: str, right: str) -> Column:
        return F.struct(cut_score(F.col("a"), F.col(left), F.col(right)).alias("score"),
                        F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))

    weakest = joined.withColumn("cut", F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3"))).select(
        "lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (free.unionByName(weakest).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= per_language).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
