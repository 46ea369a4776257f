"""Ranked search against scoring every document, on the given tables and on small made-up rows."""

import math
import os
import re
from collections import Counter

import numpy as np

from cardflow.llm import lexical_search
from cardflow.sources.tables import read_table

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")


def plain_ranking(docs, items, top=10):
    vectors = [(i, Counter(w.translate(UPPER) for w in terms_of(t))) for i, t in docs]
    vectors = [(i, v, sum(v.values())) for i, v in vectors if v]
    count, length = len(vectors), sum(n for _, _, n in vectors)
    holders = Counter(w for _, v, _ in vectors for w in v)
    out = []
    for item, text in set(items):
        found = []
        for doc_id, v, n in vectors:
            m = 10 + 90 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1)))
                        * (1000000000 * v[w] // (1000 * v[w] + 8 * m))
                        for w in {w.translate(UPPER) for w in terms_of(text)} if w in v)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if none else doc_id, -minus)
                for rank, (minus, none, doc_id) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=repr)


def test_equals_scoring_all_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        if os.path.isdir(path):
            docs = [tuple(r) for r in read_table(spark, path, "documents").select("doc_id", "text").collect()]
            items = [tuple(r) for r in read_table(spark, path, "benchmark").select("item_id", "text").collect()]
            got = lexical_search.benchmark_search(spark, path).collect()
            assert sorted((tuple(r) for r in got), key=repr) == plain_ranking(docs, items)
            assert got


def test_odd_rows(spark, monkeypatch):
    docs = [(1, "Red fox"), (2, "red FOX"), (2, "fox"), (None, "red fox"), (3, None), (4, "!?"), (5, "ß é " * 900),
            (6, "red " * 400), *[(10 + i, "fox red " + "x " * i) for i in range(60)]]
    items = [(1, "red fox"), (1, "red fox"), (2, None), (3, "..."), (4, "unknown"), (5, "É ß é"), (None, "x")]
    frames = (spark.createDataFrame([(*r, 1, "s") for r in docs], "doc_id long, text string, n int, terms string"),
              spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, item int"))
    got = lexical_search.rank_documents(*frames)
    expected = plain_ranking(docs, items)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected
    # Items in several blocks, and tiny pieces of the tree, change nothing.
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 8)
    assert sorted((tuple(r) for r in lexical_search.rank_documents(*frames).collect()), key=repr) == expected
    assert lexical_search.rank_documents(frames[0].limit(0), frames[1]).isEmpty()
    assert lexical_search.rank_documents(frames[0], frames[1].limit(0)).isEmpty()


def test_tree_search_skips_nothing_that_counts():
    random = np.random.default_rng(5)
    for columns in (1, 7, 20):
        counts = random.poisson(0.4, (500, columns)).astype(np.int64)
        norms, weights = random.integers(10, 300, 500), random.integers(0, 4000, columns)
        ids = random.permutation(500).tolist()
        scores = lexical_search.scores(counts, norms, weights)
        expected = sorted((-int(s), False, i) for s, i in zip(scores, ids) if s > 0)[:10]
        assert lexical_search.search_tree(counts, norms, weights, ids, [], 10) == expected
