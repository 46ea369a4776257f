"""MinHash near-duplicates: documents that share most of their word shingles, linked transitively.

Each shingle set gets 128 MinHash samples, used in two ways.  In bands of four
they name buckets: a pair with a similarity of 0.8 shares one of the 32 with a
probability of 0.99999995.  Folded into an odd sketch, a bitmap that keeps the
parity of the samples falling on each bit, they verify candidates: the bits in
which two sketches differ tell how many samples differ.  Pairs whose sketches
leave a similarity of 0.8 possible are confirmed on their full sets.

Buckets are never expanded into pairs.  Equal sets are folded first.  Then:

1. All members of a bucket are compared with its first one.  This joins most of
   a group, however large.
2. Only buckets that still hold different groups are searched through, in blocks
   of bounded size: members outside the bucket's main group against all others.
   Sketches tell which members need their full sets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.text import row_key
from cardflow.llm.word_blocks import blocks, mix, number_words
from cardflow.operators.identity import label_components
from cardflow.session import write_once
from cardflow.sources.tables import read_table

SHINGLE_WORDS = 4
MIN_SIMILARITY = 80  # per cent
SAMPLES, BAND_SAMPLES = 128, 4
SKETCH_BITS = 512
BLOCK_ROWS = 4096

_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
_STEPS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _most_bits() -> int:
    """Sketches of a similar pair differ in no more bits than this, but for about one in a million."""
    share = 1 - MIN_SIMILARITY / 100
    differing = SAMPLES * share + 5 * (SAMPLES * share * (1 - share)) ** 0.5
    odd = (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing)) / 2
    return round(SKETCH_BITS * odd + 2 * (SKETCH_BITS * odd * (1 - odd)) ** 0.5)


MOST_BITS = _most_bits()


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hash, text number): the different shingles of every text, sorted by text and hash."""
    numbers, text_of, words = number_words([t.lower().translate(_SPACES) for t in texts])
    ids = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))[numbers]
    n_words = np.bincount(text_of, minlength=len(texts))
    found = []
    for size in range(1, SHINGLE_WORDS + 1):
        last = len(ids) - size + 1
        if last <= 0:
            break
        whole = text_of[:last] == text_of[size - 1:]
        # A text of fewer words is one shingle.
        fits = n_words[text_of[:last]] >= size if size == SHINGLE_WORDS else n_words[text_of[:last]] == size
        starts = np.flatnonzero(whole & fits)
        shingle = np.full(len(starts), size, np.uint64)
        for i in range(size):
            shingle = mix(shingle + ids[starts + i])
        found.append((shingle, text_of[starts]))
    hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
    owners = np.concatenate([t for _, t in found]) if found else np.zeros(0, np.int64)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def summaries(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names and odd sketch of every set; ``starts`` tells where each one begins."""
    samples = np.column_stack([np.minimum.reduceat((hashes ^ step) * (step | np.uint64(1)), starts)
                               for step in _STEPS]) if len(starts) else np.zeros((0, SAMPLES), np.uint64)
    # Equal samples of different hash functions must not cancel out, hence the step.
    places = (mix(samples + _STEPS) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    odd = np.zeros((len(starts), SKETCH_BITS), bool)
    rows = np.arange(len(starts))
    for column in places.T:
        odd[rows, column] ^= True
    names = np.tile(np.arange(SAMPLES // BAND_SAMPLES, dtype=np.uint64), (len(starts), 1))
    for i in range(BAND_SAMPLES):
        names = mix(names + samples[:, i::BAND_SAMPLES])
    return names.view(np.int64), np.packbits(odd, axis=1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))


def summarise_sets(docs: DataFrame) -> DataFrame:
    """``row`` of every document with its set's size n, digest, bucket names and odd sketch.

    ``docs`` has row (see ``row_key``) and text.  A set without shingles has null in place of the rest.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            hashes, owners = shingle_sets(texts)
            n = np.bincount(owners, minlength=len(texts))
            full = np.flatnonzero(n)
            starts = (np.cumsum(n) - n)[full]
            names, sketches = summaries(hashes, starts)
            digests = [xxhash.xxh3_128_digest(part.tobytes()) for part in np.split(hashes, starts[1:])]
            place = np.full(len(texts), -1)
            place[full] = np.arange(len(full))
            places = pa.array(place, mask=place < 0)
            columns = [pa.array(digests[:len(full)], pa.binary()), _lists(names), _lists(sketches)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n), *[c.take(places) for c in columns]],
                names=["row", "n", "digest", "buckets", "sketch"])

    return docs.mapInArrow(summarise, "row struct<doc_id: long, text_hash: long>, n long, digest binary, "
                                      "buckets array<long>, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``id`` and the full shingle set of every text."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            hashes, owners = shingle_sets(texts)
            ends = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))],
                names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(expand, "id long, shingles array<long>")


def _similar_size(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * MIN_SIMILARITY


def links_to_first(shared: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """Confirmed links (s, d) between members of buckets and the first member of each."""
    pairs = shared.where("id <> first").select("id", "first").distinct()
    sides = [sets.select(F.col("id").alias(key), F.col("n").alias(f"n_{key}"), F.col("sketch").alias(f"sketch_{key}"))
             for key in ("id", "first")]
    differing = sum((F.bit_count(F.col("sketch_id")[i].bitwiseXOR(F.col("sketch_first")[i]))
                     for i in range(SKETCH_BITS // 64)), F.lit(0))
    close = (pairs.join(sides[0], "id").join(sides[1], "first")
             .where(_similar_size("n_id", "n_first") & (differing <= MOST_BITS)).select("id", "first"))
    common = F.size(F.array_intersect("a", "b"))
    return (close.join(full.withColumnRenamed("shingles", "a"), "id")
            .join(full.select(F.col("id").alias("first"), F.col("shingles").alias("b")), "first")
            .where(100 * common >= MIN_SIMILARITY * (F.size("a") + F.size("b") - common))
            .select(F.col("id").alias("s"), F.col("first").alias("d")))


def mixed_blocks(members: DataFrame) -> DataFrame:
    """Members of buckets with several groups, dealt into blocks that can be searched one by one.

    ``members`` has bucket, id and label.  A block holds some members outside the
    bucket's main group (asks) and some of all its members.  Every two members of
    different groups meet in a block.
    """
    groups = members.groupBy("bucket", "label").count()
    buckets = groups.groupBy("bucket").agg(
        F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("n")).where("main.count < n")
    parts = members.join(buckets, "bucket").select(
        "bucket", "id", "label", (F.col("label") != F.col("main.label")).alias("asks"),
        F.ceil((F.col("n") - F.col("main.count")) / BLOCK_ROWS).cast("int").alias("asking"),
        F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("asked"))

    def share(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asks = parts.where("asks").select("bucket", "id", "label", "asks", share("asking").alias("i"), every("asked").alias("k"))
    others = parts.select("bucket", "id", "label", F.lit(False).alias("asks"), every("asking").alias("i"),
                          share("asked").alias("k"))
    return asks.unionAll(others)


def _columns(group: pa.Table, *names: str) -> list[np.ndarray]:
    return [group[name].to_numpy() for name in names]


def _sketches(group: pa.Table) -> np.ndarray:
    return group["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(group.num_rows, -1)


def close_members(asks: np.ndarray, labels: np.ndarray, sizes: np.ndarray,
                  sketches: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each asking row with the rows of other groups that may be similar, the closest first."""
    for at in np.flatnonzero(asks).tolist():
        bits = np.bitwise_count(sketches ^ sketches[at]).sum(axis=1)
        small, large = np.minimum(sizes, sizes[at]), np.maximum(sizes, sizes[at])
        near = np.flatnonzero((bits <= MOST_BITS) & ~asks & (labels != labels[at])
                              & (small * 100 >= large * MIN_SIMILARITY))
        if len(near):
            yield at, near[np.argsort(bits[near], kind="stable")]


def members_to_confirm(blocks_: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of the blocks that have a close partner by their sketches, with n and sketch."""
    def search(group: pa.Table) -> pa.Table:
        asks, labels, sizes = _columns(group, "asks", "label", "n")
        sketches = _sketches(group)
        needed = np.zeros(group.num_rows, bool)
        for at, near in close_members(asks, labels, sizes, sketches):
            needed[at] = needed[near] = True
        return group.filter(pa.array(needed))

    rows = blocks_.join(sets.select("id", "n", "sketch"), "id").select(
        "bucket", "i", "k", "asks", "id", "label", "n", "sketch")
    return rows.groupBy("bucket", "i", "k").applyInArrow(search, rows.schema)


def confirmed_links(rows: DataFrame, full: DataFrame) -> DataFrame:
    """Links (s, d) that join the groups of each block, confirmed on full sets."""
    def search(group: pa.Table) -> pa.Table:
        asks, labels, sizes, ids = _columns(group, "asks", "label", "n", "id")
        labels = labels.copy()
        sketches = _sketches(group)
        shingles = [s.values.to_numpy() for s in group["shingles"]]
        links = []
        for at, near in close_members(asks, labels, sizes, sketches):
            for other in near.tolist():
                if labels[other] == labels[at]:
                    continue  # joined by an earlier link
                common = len(np.intersect1d(shingles[at], shingles[other], assume_unique=True))
                if 100 * common >= MIN_SIMILARITY * (sizes[at] + sizes[other] - common):
                    links.append((ids[at], ids[other]))
                    labels[labels == labels[other]] = labels[at]
        return pa.table({"s": pa.array([s for s, _ in links], pa.int64()),
                         "d": pa.array([d for _, d in links], pa.int64())})

    return rows.join(full, "id").groupBy("bucket", "i", "k").applyInArrow(search, "s long, d long")


def set_groups(sets: DataFrame, texts_of: DataFrame) -> DataFrame:
    """(id, label) of every set that is linked with another.

    ``sets`` has id, n, buckets and sketch; ``texts_of`` gives id and text.
    """
    rows = sets.select("id", F.explode("buckets").alias("bucket"))
    firsts = rows.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = write_once(rows.join(firsts, "bucket").select("bucket", "id", "first"), "minhash")
    full = write_once(full_sets(texts_of.join(shared.select("id").distinct(), "id", "left_semi")), "minhash")
    links = write_once(links_to_first(shared, sets, full), "minhash")
    labels = label_components(links)
    members = shared.join(labels, "id", "left").select("bucket", "id", F.coalesce("label", "id").alias("label"))
    to_confirm = write_once(members_to_confirm(mixed_blocks(members), sets), "minhash")
    more = write_once(confirmed_links(to_confirm, full), "minhash")
    return labels if more.isEmpty() else label_components(links.unionAll(more))


def near_duplicate_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    component_id is the smallest doc_id reachable over links.  A text without
    words, null included, is linked with nothing.  Rows without an id, repeated
    rows and different texts under one id are each judged by their own text; ids
    that are null come last, so component_id is null only where no row of the
    group has one.  Other columns don't matter.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text")).select(
        row_key().alias("row"), "text")
    rows = write_once(summarise_sets(docs), "minhash")
    # Ids follow the order of documents, so a text comes before its later copies.
    sets = write_once(rows.where("n > 0").groupBy("digest").agg(
        F.min(F.struct(F.isnull("row.doc_id").alias("no_id"), "row")).alias("first"),
        *[F.first(c).alias(c) for c in ("n", "buckets", "sketch")])
        .orderBy("first").withColumn("id", F.monotonically_increasing_id()), "minhash")
    texts_of = docs.join(sets.select("id", "first.row"), "row").dropDuplicates(["id"]).select("id", "text")
    labels = set_groups(sets, texts_of)
    grouped = sets.select("id", "digest", "first").join(labels, "id")
    smallest = grouped.groupBy("label").agg(F.min("first").alias("smallest"))
    others = grouped.join(smallest, "label").select("digest", F.col("smallest.row.doc_id").alias("linked"))
    own = sets.select("digest", F.col("first.row.doc_id").alias("own")).join(others, "digest", "left")
    return rows.join(own, "digest", "left").select(
        "row.doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("row.doc_id")).otherwise(F.coalesce("linked", "own")).alias("component_id"))


def document_similar_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles and near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_sets(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
