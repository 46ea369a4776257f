"""Exact substring deduplication: long byte strings that occur more than once.

Every string of WIDTH bytes (a window) that also starts anywhere else, in
another document or the same one, is removed with all its occurrences.  Windows
never cross documents.

1. Anchors.  Each window is named by its smallest hash of SEED bytes.  Equal
   windows have equal names, and neighbouring windows mostly share one, so a
   document becomes a few runs of windows per kilobyte.  A run whose name occurs
   only once can't repeat.
2. Runs with the same name and bytes are folded into one with a count.
3. Different runs with the same name may still share some windows.  A suffix
   array over their bytes (see ``suffix_array``) puts equal windows side by side.
   A name with many different runs is dealt into blocks of limited size, and
   window digests then find what is shared between blocks.

Texts are joined twice: to fetch the bytes of different runs with equal names,
and to cut the result.  Everything between is narrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.suffix_array import suffix_array
from cardflow.llm.text import row_key, utf8
from cardflow.session import write_once
from cardflow.sources.tables import read_table

WIDTH = 400
SEED = 200

# Different runs sorted together (about 2 MB of text), and bytes of text hashed at once.
BLOCK_RUNS = 4096
CHUNK = 1 << 22

Range = tuple[int, int]  # first and last window


_BASE = 0x9E3779B97F4A7C15


def _powers(size: int, known: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    if len(known.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            known[name] = np.concatenate([[np.uint64(1)], np.cumprod(
                np.full(max(size, 1 << 16), base, dtype=np.uint64))])
    return known["up"][:size], known["down"][:size]


def window_anchors(data: bytes, width: int = WIDTH) -> Iterator[tuple[int, int, int]]:
    """(name, first, last) of each run of windows that share their smallest hash.

    The runs cover all window starts in order.
    """
    starts = len(data) - width + 1
    for base in range(0, starts, CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK, starts - base) + width - 1, base)
        # The polynomial hash of any string is a difference of two prefix sums,
        # shifted back to the string's start.
        powers, inverse = _powers(len(part))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((part + np.uint64(1)) * powers)])
        hashes = (sums[SEED:] - sums[:-SEED]) * inverse[:len(part) - SEED + 1]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        # Upper half hash, lower half position: a minimum is the leftmost of its equals.
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        span, seeds = 1, width - SEED + 1
        while 2 * span <= seeds:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < seeds:
            least = np.minimum(least[:span - seeds], least[seeds - span:])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.concatenate([first[1:], [len(least)]]) - 1
        names = hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64)
        yield from zip(names.tolist(), (first + base).tolist(), (last + base).tolist())


def document_runs(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, name, bytes_hash, first, last) of every run; doc is the document's ``row_key``."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                data = utf8(text)
                rows += [(doc_id, text_hash, name, digest(data[a:b + width]) - 2 ** 63, a, b)
                         for name, a, b in window_anchors(data, width)]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "name", "bytes_hash", "first", "last"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(row_key().alias("doc"), "text").select("doc.*", "text").mapInPandas(
        runs, f"doc_id {kind}, text_hash long, name long, bytes_hash long, first int, last int").select(
        F.struct("doc_id", "text_hash").alias("doc"), "name", "bytes_hash", "first", "last")


def as_ranges(positions: list[int]) -> list[Range]:
    """Ascending positions as ranges of consecutive ones."""
    ranges: list[Range] = []
    for p in positions:
        if ranges and ranges[-1][1] == p - 1:
            ranges[-1] = (ranges[-1][0], p)
        else:
            ranges.append((p, p))
    return ranges


def repeated_windows(runs: list[bytes], width: int = WIDTH) -> list[list[Range]]:
    """For each run's bytes, the windows that occur again in it or in another of the runs."""
    text = b"".join(runs)
    run_of = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    begin = np.cumsum([0] + [len(r) for r in runs])
    inside = np.arange(len(text)) + width <= begin[run_of + 1]
    order = np.array(suffix_array(text), dtype=np.int64)
    repeated, before, window = set(), -1, b""
    for s in order[inside[order]].tolist():
        this = text[s:s + width]
        if this == window:
            repeated |= {before, s}
        before, window = s, this
    found: list[list[int]] = [[] for _ in runs]
    for s in sorted(repeated):
        found[run_of[s]].append(s - int(begin[run_of[s]]))
    return [as_ranges(positions) for positions in found]


def shared_in_blocks(runs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(name, bytes_hash, from, to): windows that runs of one name and block share."""

    @F.pandas_udf("array<struct<bytes_hash: bigint, from: int, to: int>>")
    def compare(groups: pd.Series) -> pd.Series:
        return pd.Series([[
            {"bytes_hash": run["bytes_hash"], "from": a, "to": b}
            for run, found in zip(group, repeated_windows([r["data"] for r in group], width))
            for a, b in found] for group in groups], dtype=object)

    block = F.pmod("bytes_hash", F.col("blocks")).alias("block")
    groups = runs.groupBy("name", block).agg(F.collect_list(F.struct("bytes_hash", "data")).alias("group"))
    return groups.select("name", F.explode(compare("group")).alias("r")).select("name", "r.*")


def shared_between_blocks(runs: DataFrame, width: int = WIDTH) -> DataFrame:
    """The same for names with several blocks, by counting the digest of every window."""

    @F.pandas_udf("array<bigint>")
    def digests(data: pd.Series) -> pd.Series:
        digest = xxhash.xxh3_64_intdigest
        return data.map(lambda d: [digest(d[i:i + width]) - 2 ** 63 for i in range(len(d) - width + 1)])

    @F.pandas_udf("array<struct<from: int, to: int>>")
    def join_up(places: pd.Series) -> pd.Series:
        return places.map(lambda p: [{"from": a, "to": b} for a, b in as_ranges(sorted(p))])

    windows = runs.where("blocks > 1").select(
        "name", "bytes_hash", F.posexplode(digests("data")).alias("at", "window"))
    often = windows.groupBy("name", "window").agg(F.count("*").alias("n")).where("n > 1")
    places = (windows.join(often, ["name", "window"]).groupBy("name", "bytes_hash")
              .agg(F.collect_list("at").alias("places")))
    return places.select("name", "bytes_hash", F.explode(join_up("places")).alias("r")).select(
        "name", "bytes_hash", "r.*")


def repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, ranges): the first and last repeated windows, for documents that have any.

    ``docs`` has doc_id and text; doc is their ``row_key``.  Texts shorter than
    ``width`` bytes, null included, have no windows.
    """
    runs = write_once(document_runs(docs, width), "substrings")
    names = runs.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    shared = write_once(runs.join(names, "name", "left_semi"), "substrings")
    folded = write_once(shared.groupBy("name", "bytes_hash").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "last")).alias("at")),
        "substrings")
    mixed = folded.groupBy("name").agg(F.count("*").alias("different")).where("different > 1")
    wanted = (folded.join(mixed, "name")
              .select("name", "bytes_hash", "at.*", F.expr(f"(different - 1) div {BLOCK_RUNS} + 1").alias("blocks"))
              .groupBy("doc").agg(F.collect_list(F.struct(
                  "name", "bytes_hash", "blocks", "first", "last")).alias("runs")))
    data = F.col("text").cast("binary").substr(F.col("run.first") + 1,
                                               F.col("run.last") - F.col("run.first") + width)
    different = write_once(
        docs.select(row_key().alias("doc"), "text").join(wanted, "doc")
        .select("text", F.explode("runs").alias("run"))
        .select("run.name", "run.bytes_hash", "run.blocks", data.alias("data")), "substrings")
    copied = folded.where("copies > 1").select(
        "name", "bytes_hash", F.lit(0).alias("from"), (F.col("at.last") - F.col("at.first")).alias("to"))
    found = copied.unionAll(shared_in_blocks(different, width)).unionAll(
        shared_between_blocks(different, width))
    return (shared.join(found, ["name", "bytes_hash"]).groupBy("doc").agg(F.collect_list(
        F.struct((F.col("first") + F.col("from")).alias("from"),
                 (F.col("first") + F.col("to")).alias("to"))).alias("ranges")))


def removed_spans(ranges: list[Range], width: int = WIDTH) -> list[Range]:
    """Start and end (exclusive) of the bytes that the windows cover, joined where they touch."""
    spans: list[Range] = []
    for first, last in sorted(ranges):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + width))
        else:
            spans.append((first, last + width))
    return spans


def cut_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, text, spans, kept): removed byte ranges and the remaining bytes of every document.

    A cut may fall inside a character, so what is kept is bytes, not text.
    Repeated rows repeat each other's strings; a null doc_id is a value like any other.
    """

    @F.pandas_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            data = utf8(text)
            spans = removed_spans([(r["from"], r["to"]) for r in found], width) if found is not None else []
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append(([{"start": a, "end": b} for a, b in spans], kept))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return (docs.select(row_key().alias("doc"), "text").join(repeated_strings(docs, width), "doc", "left")
            .select("doc.doc_id", "text", cut("text", "ranges").alias("cut"))
            .select("doc_id", "text", "cut.*"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that stand in a repeated string, and a digest of the rest."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
