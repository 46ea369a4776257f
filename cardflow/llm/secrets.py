"""Secret scans: known credential shapes and high-entropy strings.

Three patterns find credentials by their shape: values assigned to a telling
name, access key ids, and long hexadecimal strings.  Strings that no pattern
names are found by their randomness.  A window slides over each candidate
string while per-character counts are kept up to date, and the Shannon entropy
of every window is compared with the limit of its character class.  A window at
or above the limit marks the whole run of its class, so no end of a secret stays
behind.  Strings with separators are judged by segment first, since paths and
addresses are as varied as keys.  An allow-list suppresses such spans (never the pattern matches) where a
random look has a harmless reason.

Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.text import unused_name
from cardflow.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
# One of these stands in every assignment, in either case.
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
BOTH = re.compile(r"[A-Za-z][^A-Za-z0-9]*[0-9]|[0-9][^A-Za-z0-9]*[A-Za-z]")
# Long words with a number before or after them are as varied as random letters,
# but their letters and digits don't alternate.
ALTERNATING = re.compile(r"[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]")
# Character classes, narrowest first, with the entropy in bits per character of
# a random window and the mix of letters and digits that a secret has.  99 % of
# random windows reach the limits of the first three.  The last class holds paths
# and names too, so its limit is above theirs.
CLASSES = [(re.compile(r"[0-9a-fA-F]{%d,}" % WINDOW), 2.85, BOTH),
           (re.compile(r"[a-z0-9]{%d,}" % WINDOW), 3.35, ALTERNATING),
           (re.compile(r"[A-Z0-9]{%d,}" % WINDOW), 3.3, ALTERNATING),
           (re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 3.9, BOTH)]

# Harmless strings that look random: UUIDs, alphabets, keys marked as examples
# (whole keys, as the mark is only a part of them).
ALLOWED = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"|abcdefghijklmnopqrstuvwxyz|ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    r"|[A-Za-z0-9+/]{30}EXAMPLEKEY|(?<![A-Za-z0-9])[A-Za-z0-9]*EXAMPLE[A-Za-z0-9]*")

# Paths, addresses and names consist of segments like these: words, also joined
# ones as in ProjectUsersController, with or without a number behind them.
SEGMENT = re.compile(r"[A-Za-z0-9]+")
PLAIN_SEGMENT = re.compile(r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*|[A-Z]+)?[0-9]{0,4}|[0-9]+")
WORD = re.compile(r"[a-z]{3}")

_BITS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def random_windows(string: str, limit: float, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Joined (start, end) ranges of the windows whose entropy is at least ``limit``.

    Moving the window by one changes two counts, so each step costs the same
    whatever the window's width.
    """
    counts: dict[str, int] = {}
    bits = 0.0  # sum of n * log2(n) over the window's characters
    begin = end = -1
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        bits += _BITS[n + 1] - _BITS[n]
        if i >= width:
            old = string[i - width]
            n = counts[old]
            counts[old] = n - 1
            bits += _BITS[n - 1] - _BITS[n]
        if i >= width - 1 and math.log2(width) - bits / width >= limit - 1e-9:
            start = i - width + 1
            if start > end:
                if end > 0:
                    yield begin, end
                begin = start
            end = i + 1
    if end > 0:
        yield begin, end


def looks_random(string: str, limit: float, mix: re.Pattern[str]) -> bool:
    """Whether windows at or above the limit hold the mix of letters and digits."""
    return any(mix.search(string, a, b) for a, b in random_windows(string, limit))


def random_part(string: str) -> tuple[int, int]:
    """The string without the plain steps of a path around its random segments; empty if most of it is plain."""
    segments = [(m.start(), m.end(), not PLAIN_SEGMENT.fullmatch(m.group())) for m in SEGMENT.finditer(string)]
    odd = [s for s in segments if s[2]]
    if not odd:
        return 0, 0
    start, end = string.rfind("/", 0, odd[0][0]) + 1, string.find("/", odd[-1][1])
    # A few letters beside a slash may as well be the secret's own.
    start = start if WORD.search(string, 0, start) else 0
    end = end if end >= 0 and WORD.search(string, end) else len(string)
    inside = [s for s in segments if start <= s[0] < end]
    if 2 * sum(b - a for a, b, is_odd in inside if is_odd) < sum(b - a for a, b, _ in inside):
        return 0, 0
    return start, end


def without(parts: list[tuple[int, int]], cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What ordered ``cuts``, each inside one of the ordered ``parts``, leave of them."""
    edges = sorted([*(x for part in parts for x in part), *(x for cut in cuts for x in cut)])
    return [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]


def entropy_spans(text: str) -> list[tuple[int, int]]:
    """Spans of random-looking strings that mix letters with digits and aren't allowed.

    Allowed strings and the spans of narrower classes are cut out; what is left
    on either side is scanned on its own.
    """
    spans = []
    for candidate in CANDIDATE.finditer(text):
        string, offset = candidate.group(), candidate.start()
        if string.isalpha() or string.isdigit():
            continue
        parts = without([(0, len(string))], [m.span() for m in ALLOWED.finditer(string)])
        for chars, limit, mix in CLASSES:
            runs = [run.span() for a, b in parts for run in chars.finditer(string, a, b)]
            if chars is CLASSES[-1][0]:
                # Only this class holds separators.
                runs = [(a + x, a + y) for a, b in runs for x, y in [random_part(string[a:b])] if y - x >= WINDOW]
            found = [(a, b) for a, b in runs if looks_random(string[a:b], limit, mix)]
            spans += [(offset + a, offset + b) for a, b in found]
            parts = without(parts, found)
    return spans


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a whole text in order of start, then kind; null has none."""
    text = text or ""
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                  if len(m.group(2)) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans + [(a, 3, b) for a, b in entropy_spans(text)])


def write_spans(spans: list[Span]) -> str:
    """kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Input rows plus column ``out``: counts per pattern, a digest of their spans, all spans."""

    @F.pandas_udf("struct<n_assign: bigint, n_access: bigint, n_hex: bigint, "
                  "base_sha256: string, spans: string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in map(find_secrets, texts):
            base = [s for s in spans if s[1] < 3]
            kinds = [s[1] for s in base]
            rows.append((*map(kinds.count, range(3)),
                         hashlib.sha256(write_spans(base).encode()).hexdigest(),
                         write_spans(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.withColumn(out, scan(text))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by a mark of its kind."""
    parts, at = [], 0
    for start, kind, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]} removed]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All rows and columns, with secrets cut from the text and its length updated.

    A text without secrets, null included, stays as it is, and so does its length.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore").astype(object)

    new = unused_name(docs, "redacted")
    done = docs.withColumn(new, clean(text))
    changes = {text: F.col(new)}
    if length in docs.columns:
        changes[length] = F.when(F.col(new).eqNullSafe(F.col(text)), F.col(length)).otherwise(
            F.length(new).cast(docs.schema[length].dataType))
    return done.select(*[changes.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, digest and spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs).select("doc_id", "secrets.*")
