"""SimHash near-duplicates: fingerprints that differ in a few bits, linked transitively.

A document's fingerprint is the bitwise majority of its shingles' hashes.  Two
fingerprints that differ in at most two bits differ in at most two of their
eight bytes, so at least six bytes agree, each at its own position.

The inverted index uses this minimum.  A list is named by six byte positions
and their values and holds the fingerprints that have them, so the tally of
shared positional bytes of any two in a list has already reached six, and pairs
below the minimum never meet.  Members of a list can only differ in the other
two bytes.  Their bits are verified by looking up the 136 values within two
bits of a member's own, so no list is expanded into pairs, and a list has at
most 65,536 members.

Equal fingerprints are folded into one before the index, whatever their number.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.text import row_key, unused_name, utf8
from cardflow.operators.identity import label_components
from cardflow.session import write_once
from cardflow.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2  # two positions stay free in each list, so this can't exceed 2

_FREE_BYTES = list(combinations(range(8), MAX_BITS))
_NEAR = [1 << a for a in range(16)] + [1 << a | 1 << b for a, b in combinations(range(16), 2)]


def fingerprint(text: str | None) -> int:
    """64-bit SimHash of the whole text, as a signed number; 0 without words."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts, (ends[size - 1:] - 1).tolist())), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, text: str = "text", out: str = "fp") -> DataFrame:
    """Input rows plus the fingerprint of each text as a long; null counts as empty."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x) for x in texts], dtype="int64")

    return docs.withColumn(out, of(text))


def link_list(first: int, second: int, members: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links (id, smaller id) that join a list's members within MAX_BITS bits.

    ``members`` are (fingerprint, id) pairs that agree outside bytes ``first``
    and ``second``.  Each group of linked members is returned as a star.
    """
    ids = {(fp >> 8 * first & 255) << 8 | (fp >> 8 * second & 255): i for fp, i in members}
    links, todo = [], dict(sorted(ids.items(), key=lambda x: x[1]))
    while todo:
        value = next(iter(todo))
        hub, reached = todo.pop(value), [value]
        while reached:
            value = reached.pop()
            for near in _NEAR:
                i = todo.pop(value ^ near, None)
                if i is not None:
                    links.append((i, hub))
                    reached.append(value ^ near)
    return links


def near_links(prints: DataFrame) -> DataFrame:
    """Links (s, d) that connect fingerprints within MAX_BITS bits; ``prints`` has fp, id."""
    masks = [int(np.uint64(2 ** 64 - 1 - sum(255 << 8 * b for b in free)).astype(np.int64))
             for free in _FREE_BYTES]
    lists = (prints.select("fp", "id", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("free", "shared"))
        .groupBy("free", "shared").agg(F.collect_list(F.struct("fp", "id")).alias("members"))
        .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<s: bigint, d: bigint>>")
    def link(free: pd.Series, members: pd.Series) -> pd.Series:
        return pd.Series([
            [{"s": s, "d": d} for s, d in link_list(
                *_FREE_BYTES[f], [(int(m["fp"]), int(m["id"])) for m in group])]
            for f, group in zip(free, members)], dtype=object)

    return lists.select(F.explode(link("free", "members")).alias("l")).select("l.s", "l.d").distinct()


def linked_groups(prints: DataFrame) -> DataFrame:
    """(fp, first): the smallest key of all rows that a fingerprint reaches over links.

    ``prints`` has fp and key, a struct that starts with whether doc_id is null.
    """
    distinct = write_once(prints.groupBy("fp").agg(F.min("key").alias("key")), "simhash")
    labels = label_components(near_links(distinct.select("fp", F.col("fp").alias("id"))))
    # Most fingerprints have no link and need no further step.
    linked = distinct.join(labels, F.col("fp") == F.col("id"), "left").select("fp", "key", "label")
    first = (linked.where("label is not null").groupBy("label").agg(F.min("key").alias("first")))
    return linked.join(first, "label", "left").select("fp", F.coalesce("first", "key").alias("first"))


def near_duplicate_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, fp, component_id): fingerprint and the smallest doc_id reachable over links.

    Texts without words have fingerprint 0 and link like any other.  Null ids
    come last, so component_id is null only where no row of the group has an id.
    """
    prints = write_once(fingerprint_documents(
        docs.select("doc_id", F.col(text).alias("text"))).select("doc_id", "fp"), "simhash")
    groups = linked_groups(prints.select("fp", F.struct(F.isnull("doc_id"), "doc_id").alias("key")))
    return prints.join(groups, "fp").select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, all columns kept.

    It's the row with the smallest doc_id; rows without an id come last, and
    texts under one id are ordered by their hash.  Repeated rows count as one.
    """
    prints = write_once(fingerprint_documents(docs.select("doc_id", "text")).select(
        "fp", F.struct(F.isnull("doc_id"), row_key().alias("row")).alias("key")), "simhash")
    name = unused_name(docs, "kept_row")
    kept = linked_groups(prints).select(F.col("first.row").alias(name)).distinct()
    # Repeats are folded before the shuffle that the join needs anyway.
    return docs.withColumn(name, row_key()).dropDuplicates([name]).join(kept, name, "left_semi").drop(name)
