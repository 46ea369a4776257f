"""Quality rules: fixed limits and boosted trees over document statistics.

Every document gets statistics of its whole text.  Two fixed limits reject
fragments and texts that mostly repeat themselves.  The rest is judged by
gradient-boosted trees trained on reviewed documents.  The trees are complete
and flattened into node arrays, so a batch of documents walks each tree with
one array step per level.  Features that can only speak against a document
(symbols, repetition, capitals) are constrained: raising one never raises the
score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.text import unused_name, utf8
from cardflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Reviewed documents used for training: at most this many, those with the
# smallest hash of their id.
TRAINING_ROWS = 8000

# A document is rejected only below this score, so doubtful ones stay.
MIN_SCORE = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
            "capital_share", "digit_share", "distinct_share", "mark_share"]
# -1: raising the feature never raises the score; 0: free.
MONOTONE = [0, 0, -1, -1, -1, -1, 0, 0, -1]


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the list."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: set[tuple] = set()
    repeated: set[tuple] = set()
    for window in windows:
        (repeated if window in seen else seen).add(window)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if window in repeated:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def document_stats(text: str | None) -> tuple[list[int], list[float]]:
    """The five counts and the model features of one whole text."""
    text = text or ""
    data = utf8(text)
    words = data.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    symbols = sum(map(text.count, SYMBOLS))
    dup_lines = duplicate_lines(text)
    repeat = repeated_words(words)
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    marks = text.count("!") + text.count("?")
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    features = [np.log1p(n), chars * per_word, symbols * per_word,
                dup_lines / (text.count("\n") + 1), repeat * per_word, capitals * per_char,
                digits * per_char, len(set(words)) * per_word, marks * per_word]
    return [n, chars, symbols, dup_lines, repeat], features


@dataclass
class BoostedTrees:
    """Complete trees of one depth as node arrays: a node's children are 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); values above it go right
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def _best_split(binned, grad, hess, cuts, monotone, low, high, ridge=1.0):
    """(gain, feature, bin, left value, right value) of a node's best allowed split."""
    value = lambda g, h: np.clip(-g / (h + ridge), low, high)
    best = None
    for j, edges in enumerate(cuts):
        size = len(edges) + 1
        g = np.cumsum(np.bincount(binned[:, j], grad, size))
        h = np.cumsum(np.bincount(binned[:, j], hess, size))
        left, right = value(g[:-1], h[:-1]), value(g[-1] - g[:-1], h[-1] - h[:-1])
        loss = lambda v, g, h: g * v + (h + ridge) * v * v / 2
        whole = value(g[-1], h[-1])
        gain = (loss(whole, g[-1], h[-1]) - loss(left, g[:-1], h[:-1])
                - loss(right, g[-1] - g[:-1], h[-1] - h[:-1]))
        allowed = (h[:-1] > 1) & (h[-1] - h[:-1] > 1) & (monotone[j] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        k = int(np.argmax(gain)) if len(gain) else 0
        if len(gain) and gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
            best = (gain[k], j, k, left[k], right[k])
    return best


def train_trees(rows: np.ndarray, good: np.ndarray, monotone: list[int] = MONOTONE,
                trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Boost Newton steps on the log loss over quantile bins.

    A constrained split keeps its halves on their side of the halves' middle
    value further down the tree, so the constraint holds for whole trees.
    """
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1]))
            for j in range(rows.shape[1])]
    binned = np.column_stack([np.searchsorted(c, rows[:, j], "left") for j, c in enumerate(cuts)])
    share = np.clip(good.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - good, p * (1 - p)
        nodes = [(0, np.arange(len(rows)), -np.inf, np.inf, 0.0)]
        while nodes:
            node, at, low, high, value = nodes.pop()
            if node >= inner:
                leaf[t, node - inner] = rate * value
                total[at] += rate * value
                continue
            split = _best_split(binned[at], grad[at], hess[at], cuts, monotone, low, high)
            if split is None:  # everything goes left
                nodes += [(2 * node + 1, at, low, high, value), (2 * node + 2, at[:0], low, high, value)]
                continue
            _, j, k, left, right = split
            feature[t, node], threshold[t, node] = j, cuts[j][k]
            goes_left, middle = binned[at, j] <= k, (left + right) / 2
            bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)),
                      1: ((low, middle), (middle, high))}[monotone[j]]
            nodes += [(2 * node + 1, at[goes_left], *bounds[0], left),
                      (2 * node + 2, at[~goes_left], *bounds[1], right)]
    return BoostedTrees(feature, threshold, leaf, base)


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text",
                      max_rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Train on a bounded sample of reviewed documents; None without both outcomes.

    ``labels`` has doc_id and quality (1 good, 0 poor; null is skipped).
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: document_stats(x)[1])

    # The sample has at most max_rows ids, so it may be broadcast at any scale.
    # Rows that repeat an id are folded, so what is collected has the same bound.
    rows = (docs.select("doc_id", F.col(text).alias("_text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features("_text").alias("features"))
            .groupBy("doc_id", "quality").agg(F.min("features").alias("features"))
            .select("quality", "features").toPandas())
    if rows["quality"].nunique() < 2:
        return None
    # Collected rows come in no fixed order; sorted, the same sample gives the same trees.
    rows = rows.assign(key=rows["features"].map(tuple)).sort_values(["key", "quality"])
    return train_trees(np.array(rows["features"].tolist()), rows["quality"].to_numpy(float))


def judge_quality(docs: DataFrame, model: BoostedTrees | None, text: str = "text",
                  min_score: float = MIN_SCORE, out: str = "quality",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Input rows plus column ``out``: a struct of the counts, base_failed, score and kept.

    A null or empty text has no words and fails.  Without a model the fixed
    limits decide alone and the score is null.
    """
    fields = ", ".join(f"{c}: bigint" for c in COUNTS)

    @F.pandas_udf(f"struct<{fields}, score: double>")
    def stats(texts: pd.Series) -> pd.DataFrame:
        counts, features = zip(*map(document_stats, texts)) if len(texts) else ((), ())
        out = pd.DataFrame(list(counts), columns=COUNTS, dtype="int64")
        out["score"] = (model.score(np.array(features)) if model and len(texts)
                        else np.full(len(texts), np.nan))
        return out

    measured = docs.withColumn(out, stats(text))
    n, repeat = F.col(f"{out}.n_words"), F.col(f"{out}.n_repeat_words")
    failed = (n < min_words) | (100 * repeat > MAX_REPEATED_PERCENT * n)
    score = F.nanvl(f"{out}.score", F.lit(None).cast("double"))
    return measured.withColumn(out, F.struct(
        *[F.col(f"{out}.{c}").alias(c) for c in COUNTS], failed.alias("base_failed"),
        score.alias("score"), (~failed & (F.coalesce(score, F.lit(1.0)) >= min_score)).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document, with a model from the reviewed ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model).select(
        "doc_id", *[f"quality.{c}" for c in [*COUNTS, "base_failed", "kept", "score"]])


def keep_good_documents(docs: DataFrame, labels: DataFrame,
                        min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that pass, with their own columns.

    With ``min_words=1`` only texts without words fail for their length, and
    the trees tell short good texts from short junk.
    """
    verdict = unused_name(docs, "quality")
    judged = judge_quality(docs, fit_quality_model(docs, labels), out=verdict, min_words=min_words)
    return judged.where(f"{verdict}.kept").select(*docs.columns)
