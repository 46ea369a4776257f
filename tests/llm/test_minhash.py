"""MinHash groups against comparing all pairs, on the given documents and on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest

from cardflow.llm import minhash
from cardflow.sources.tables import read_table

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return frozenset(" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))) if words else frozenset()


def plain_groups(rows):
    """(doc_id, size, smallest id reachable) by comparing every set with all others."""
    ids = {}
    for doc_id, text in rows:
        ids.setdefault(shingles(text), []).append(doc_id)
    holders = {}
    for s in ids:
        for shingle in s:
            holders.setdefault(shingle, []).append(s)
    group = {s: s for s in ids}

    def root(s):
        while group[s] is not s:
            s = group[s]
        return s

    for s in ids:
        common = {}
        for shingle in s:
            for other in holders[shingle]:
                common[other] = common.get(other, 0) + 1
        for other, n in common.items():
            if 100 * n >= 80 * (len(s) + len(other) - n):
                group[root(s)] = root(other)
    smallest = {}
    for s, own in ids.items():
        known = [i for i in own if i is not None]
        smallest.setdefault(root(s), []).extend(known)
    return sorted(((i, len(s), min(smallest[root(s)], default=None) if s else i)
                   for s, own in ids.items() for i in own), key=repr)


def groups_of(docs):
    return sorted((tuple(r) for r in minhash.near_duplicate_sets(docs).collect()), key=repr)


def test_equals_comparing_all_pairs(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if os.path.isdir(path):
            docs = [tuple(r) for r in read_table(spark, path, "documents").select("doc_id", "text").collect()]
            got = minhash.document_similar_sets(spark, path).collect()
            assert sorted((tuple(r)[:3] for r in got), key=repr) == plain_groups(docs)
            assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def altered(words, changes, pick):
    words = list(words)
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"new{pick.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [4096, 7])
def test_large_group_of_copies_with_few_direct_links(spark, monkeypatch, block):
    """Copies of one made-up text, most of them similar to the original only, which isn't the first."""
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block)
    pick = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, altered(base, pick.choice([2, 3, 4, 6, 8]), pick)) for i in range(120)] + [(500, " ".join(base))]
    rows += [(None, rows[0][1]), (None, "only here"), (None, None), (7, ""), (7, rows[1][1]), (8, " \n"), (9, "ONE two"),
             (10, "one\tTWO"), (11, "one two three"), (12, "ß " * 5000), (13, "ß " * 40)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, id int, n int")
    assert groups_of(docs) == plain_groups(rows)
    assert groups_of(docs.limit(0)) == []


def test_sketches_keep_similar_pairs():
    pick = random.Random(4)
    kept = 0
    for _ in range(200):
        base = [f"w{pick.random()}" for _ in range(400)]
        hashes, owners = minhash.shingle_sets([" ".join(base).encode(), altered(base, 11, pick).encode()])
        starts = np.searchsorted(owners, [0, 1])
        _, sketches = minhash.summaries(hashes, starts)
        kept += int(np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum()) <= minhash.MOST_BITS
    assert kept == 200
