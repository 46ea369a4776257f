"""Ranked lexical search: the best documents for each item of a query set, exactly.

Documents are cut down to the terms that the items use.  For an item, the
documents of a block form a frequent-pattern tree: each is the sequence of the
item's terms that it holds, rarest first, and equal beginnings share a path.
The tree is kept as a sorted table, in which a subtree is a range of rows.

A search goes down the tree depth first.  No document of a subtree can score
more than one with the subtree's largest count of every term and its smallest
length would.  A subtree whose bound doesn't reach the last of the best documents
so far is left out whole.  Each task passes on only its own best documents per
item, from which the best of all are picked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.text import plain_words
from cardflow.llm.word_blocks import blocks, number_words
from cardflow.session import write_once
from cardflow.sources.tables import read_table

TOP = 10
LENGTH_SHARE = 90  # per cent of the length norm that depends on a document's length

# Items are searched for in blocks of this much text; every block scans the documents once.
ITEM_BYTES = 8 << 20
LEAF_ROWS = 32
MAX_CELLS = 4_000_000

_SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every document with a word; terms not asked for only count in n."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32()))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            numbers, text_of, words = number_words([t.lower().translate(_SEPARATED) for t in texts])
            n = np.bincount(text_of, minlength=len(texts))
            term_of = np.fromiter((wanted.value.get(w, -1) for w in words), np.int64, len(words))[numbers]
            hit = term_of >= 0
            width = max(len(wanted.value), 1)
            cells, counts = np.unique(text_of[hit] * width + term_of[hit], return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(texts) + 1) * width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(n), pa.ListArray.from_arrays(ends, pa.array((cells % width).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], schema=schema).filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        vectors, "doc_id long, n long, terms array<int>, counts array<int>")


def scores(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of documents from their term counts (rows by terms) and length norms, in whole numbers."""
    return (weights * (1_000_000_000 * counts // (1000 * counts + 8 * norms[:, None]))).sum(axis=1)


def search_tree(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray, ids: list[int | None],
                best: list[tuple], top: int) -> list[tuple]:
    """The ``top`` best of ``best`` and the documents given, as sorted (-score, has no id, id).

    A row of ``counts`` is a document; its columns are the item's terms, rarest first.
    """
    # In this order, documents that begin with the same terms stand together.
    order = np.lexsort(np.packbits(counts == 0, axis=1).T[::-1])
    counts, norms = counts[order], norms[order]

    def bound(low: int, high: int) -> int:
        return int(scores(counts[low:high].max(axis=0)[None], norms[low:high].min()[None], weights)[0])

    todo = [(bound(0, len(counts)), 0, len(counts))]
    while todo:
        limit, low, high = todo.pop()
        needed = -best[-1][0] if len(best) == top else 1
        if limit < needed:
            continue
        fork = np.flatnonzero((counts[low] > 0) != (counts[high - 1] > 0))
        if high - low <= LEAF_ROWS or not len(fork):
            found = scores(counts[low:high], norms[low:high], weights)
            for at in np.flatnonzero(found >= needed).tolist():
                doc_id = ids[order[low + at]]
                best.append((-int(found[at]), doc_id is None, doc_id or 0))
            best = sorted(best)[:top]
            continue
        # The first term that not all documents share: those with it come first.
        split = low + int(np.count_nonzero(counts[low:high, fork[0]]))
        todo += sorted((bound(a, b), a, b) for a, b in ((low, split), (split, high)))
    return best


def search_documents(vectors: DataFrame, items: dict[int, tuple[np.ndarray, np.ndarray]], width: int,
                     documents: int, length: int, top: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for every item.

    ``items`` gives each item's terms, rarest first, and their weights.
    """
    queries = vectors.sparkSession.sparkContext.broadcast(items)
    schema = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {item: [] for item in queries.value}
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), batch.num_rows
            norms = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column(1).to_numpy() * documents // length
            term_of = batch.column(2).flatten().to_numpy()
            by_term = np.argsort(term_of, kind="stable")
            counts = batch.column(3).flatten().to_numpy()[by_term]
            row_of = np.repeat(np.arange(rows), batch.column(2).value_lengths().to_numpy())[by_term]
            starts = np.searchsorted(term_of[by_term], np.arange(width + 1))
            for item, (terms, weights) in queries.value.items():
                step = max(1, MAX_CELLS // len(terms))
                for low in range(0, rows, step):
                    cells = np.zeros((min(step, rows - low), len(terms)), np.int64)
                    for column, term in enumerate(terms.tolist()):
                        part = slice(starts[term], starts[term + 1])
                        a, b = np.searchsorted(row_of[part], (low, low + step))
                        cells[row_of[part][a:b] - low, column] = counts[part][a:b]
                    best[item] = search_tree(cells, norms[low:low + step], weights,
                                             ids[low:low + step], best[item], top)
        found = [(item, None if no_id else doc_id, -minus) for item, rows in best.items()
                 for minus, no_id, doc_id in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of every item, equal scores by doc_id.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Only scores
    above 0 are listed.  Texts without terms, null included, neither find nor are
    found.  Every row of ``docs`` is a document of its own; those without an id
    come last among equals.  Equal rows of ``items`` count once, and different
    texts under one id are ranked each on its own.
    """
    items = write_once(items.where("text is not null").select("item_id", "text").distinct()
                       .withColumn("item", F.monotonically_increasing_id()), "search")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    found = None
    for part in range(max(parts, 1)):
        texts = items.where(F.pmod(F.xxhash64("item"), F.lit(max(parts, 1))) == part).collect()
        words = {r["item"]: set(plain_words(r["text"])) for r in texts}
        terms = {w: i for i, w in enumerate(sorted(set().union(*words.values())))}
        vectors = write_once(term_vectors(docs, terms), "search")
        documents, length = vectors.agg(F.count("*"), F.sum("n")).first()
        holders = {r["term"]: r["count"] for r in
                   vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
        queries = {}
        for item, own in words.items():
            known = sorted((holders[terms[w]], terms[w]) for w in own if terms[w] in holders)
            if known:
                queries[item] = (np.array([t for _, t in known]), np.array(
                    [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df, _ in known]))
        best = search_documents(vectors, queries, len(terms), documents, length or 1, top)
        found = best if found is None else found.unionAll(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, for a look at what training data it resembles."""
    return rank_documents(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"))
