"""Phrases against plain counting, on the given documents and on small made-up rows."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cardflow.llm import phrases
from cardflow.sources.tables import read_table

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(rows, min_count=10, per_language=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:])
                   if 100 * a >= 50 * f[part]}
        found = []
        for p, a in candidates.items():
            if p in dropped:
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            phrase = " ".join(p)
            found.append((-score, -a, phrase.encode(), (phrase, a, f[p[:k]], f[p[k:]], totals[lang], score)))
        out += [(lang, rank, *row[3]) for rank, row in enumerate(sorted(found)[:per_language], 1)]
    return sorted(out)


def test_equals_plain_counting_on_all_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        if os.path.isdir(path):
            docs = read_table(spark, path, "documents").select("lang", "text")
            got = sorted(tuple(r) for r in phrases.document_phrases(spark, path).collect())
            assert got == plain_phrases([tuple(r) for r in docs.collect()])
            assert got


def test_odd_rows_ties_and_limits(spark):
    rows = [("en", "red car. red car! RED\tcar, red car"), ("en", None), ("en", ""), (None, "ß é ß é ß é"),
            ("en", "a b c d " * 30), ("de", "x y\nx y x y"), ("en", "red car. red car! RED\tcar, red car"),
            ("und", "ß é"), ("en", ".,;"), ("en", "w " * 2000)]
    docs = spark.createDataFrame([(*r, "mine", 1) for r in rows], "lang string, text string, word string, id int")
    for limit in (3, 2000):
        got = phrases.collocations(docs, min_count=3, per_language=limit)
        assert sorted(tuple(r) for r in got.collect()) == plain_phrases(rows, 3, limit)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_filter_gives_back_all_keys_and_counts():
    random = np.random.default_rng(1)
    for n, size, shard_bits in ((1, 2, 1), (300, 3, 4), (5000, 2, 3), (2, 3, 12)):
        keys = random.integers(0, 2 ** 63, (n, size)).astype(np.uint64)
        shard = (1 << shard_bits) - 1
        keys[:, 0] |= np.uint64(shard << 64 - shard_bits)
        keys[:, 0] &= np.uint64(2 ** 64 - 1)
        keys, _ = phrases.count_keys(keys)
        counts = random.integers(1, 600, len(keys))
        row = phrases.pack_filter(keys, counts, shard, shard_bits)
        back, numbers = phrases.unpack_filter(row, size, shard, shard_bits)
        assert (back == keys).all() and (numbers == counts).all()
        assert (phrases.permute(phrases.permute(keys)) == keys).all()


def test_counting_a_block_takes_few_times_the_memory_of_its_runs():
    import tracemalloc
    rng = np.random.default_rng(7)
    ids = rng.integers(0, 2**63, 20_000).astype(np.uint64)[rng.zipf(1.3, 1_000_000) % 20_000]
    inside = rng.random(len(ids)) < 0.9
    runs = phrases.run_starts(inside, 2)
    tracemalloc.start()
    try:
        keys = phrases.runs_at(ids, runs, 2)
        total = sum(len(f["counts"]) for f in phrases.block_filters(keys, "en", 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == len(np.unique(np.column_stack([ids[runs], ids[runs + 1]]), axis=0))
    assert peak < 2.5 * keys.nbytes


class Rows:
    """Hands the function that a job maps over its rows back to the test."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


def made_up_batches(texts, rows_per_batch):
    for at in range(0, len(texts), rows_per_batch):
        part = texts[at:at + rows_per_batch]
        yield pa.RecordBatch.from_pydict({"lang": ["en"] * len(part), "text": part})


def test_a_block_of_text_is_counted_in_small_parts():
    import tracemalloc
    rng = np.random.default_rng(3)
    words = np.array([f"word{i}" for i in range(20_000)])
    texts = [" ".join(words[rng.zipf(1.3, 300) % len(words)]) for _ in range(7000)]
    size = sum(map(len, texts))
    assert size < phrases.BLOCK_BYTES
    count = phrases.count_runs(Rows(), 2, 0)
    list(count(made_up_batches(texts[:9], 9)))  # modules that load at first use don't count
    tracemalloc.start()
    try:
        rows = n = 0
        for batch in count(made_up_batches(texts, 7000)):
            rows += sum(s is not None for s in batch["shard"].to_pylist())
            n += sum(x or 0 for x in batch["n"].to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (rows, n) == (4, 7000 * 300)  # one filter per shard, and every word counted
    assert peak < 7.3 * size


def test_parts_and_batches_of_a_block_add_up(monkeypatch):
    texts = ["red car, red car", "a red car", "car red"] * 5
    monkeypatch.setattr(phrases, "PART_BYTES", 20)
    rows = [r for b in phrases.count_runs(Rows(), 1, 0)(made_up_batches(texts, 4)) for r in b.to_pylist()]
    assert {r["word"]: r["n"] for r in rows if r["word"]} == {b"red": 20, b"car": 20, b"a": 5}
    filters = [r for r in rows if r["shard"] is not None]
    assert len({r["shard"] for r in filters}) == len(filters)
    counts = [n for r in filters for n in phrases.unpack_filter(r, 2, r["shard"], 1)[1]]
    assert sorted(counts) == [5, 5, 15]
