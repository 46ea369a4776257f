"""Packing: token sequences filled under several limits at once.

Documents become token ids.  A document that fills whole sequences is cut into
them, and what is left over is packed with other leftovers: each piece has a
demand (tokens, segments, loss-bearing tokens), each sequence has room in the
same three dimensions.  A sequence takes the piece with the largest dot product
of demand and remaining room among those that fit in every dimension, until
none fits.

Pieces are numbered and dealt by number into groups of some thousand, more only
where they are very short.  No group depends on ids or sources, or grows with the
corpus.  Only piece sizes and checksums are shuffled; ids stay where they are made.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm.text import utf8
from cardflow.session import write_once
from cardflow.sources.tables import read_table

MAX_TOKENS = 4096
MAX_SEGMENTS = 1024
END_ID = 2
# Pieces of a group, or as many more as it takes to fill the sequences below it,
# so that a group's last sequence, which may stay half empty, hardly counts.
GROUP_PIECES = 2000
GROUP_SEQUENCES = 64

TOKENIZER_FILE = "word_bpe_49k.json"


class WordTokenizer(dict):
    """Token ids by white-space separated word, each worked out when first asked for.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words.  Plain words, with or without marks
    behind them, go straight to its merge table; everything else goes through
    the whole tokenizer.
    """

    MEMORY = 2_000_000  # words remembered before starting over
    # Without U+0130, whose lower-case form isn't a single letter.
    PLAIN = re.compile(r"([A-Za-zÀ-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        # Byte-level models write each byte as a printable character: printable
        # Latin-1 bytes as themselves, the others counted on from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}

    def _part(self, part: str) -> bytes:
        """Ids of a run of letters or of marks."""
        ids = self.parts.get(part)
        if ids is None:
            lower = part.lower() if part.isascii() else "".join(map(str.lower, part)).encode(
                ).decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(lower)]).tobytes()
            self.parts[part] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = self.PLAIN.fullmatch(text)
        if plain and (text.isascii() or unicodedata.is_normalized("NFC", text) and plain[1].isalpha()):
            ids = self._part(plain[1]) + (self._part(plain[2]) if plain[2] else b"")
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if len(self) > self.MEMORY:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, utf8(text).split()))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def cut_documents(docs: DataFrame, tokenizer: str, text: str = "text",
                  max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pieces (doc_id, start, length, ids_crc32, doc_tokens) of every document.

    Each document is its text's ids and END_ID, so an empty or null text is one
    piece of one id.  Pieces are full sequences but for the last one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        words = _TOKENIZERS[tokenizer]
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(value) + end
                total = len(ids) // 4
                for start in range(0, total, max_tokens):
                    piece = ids[4 * start:4 * (start + max_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def fill_sequences(demands: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sequence number of each piece; ``demands`` is (pieces, dimensions).

    Pieces with equal demands are interchangeable, so the heuristic chooses
    among distinct demands.  Every piece must fit an empty sequence.
    """
    kinds, kind_of, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    order = np.argsort(kind_of.ravel(), kind="stable")
    next_piece = np.concatenate([[0], np.cumsum(left)[:-1]])
    weights = kinds / limits ** 2  # demand and room, both as shares of the limits
    sequence = np.empty(len(demands), dtype=np.int64)
    number, room = 0, limits.copy()
    for _ in range(len(demands)):
        fits = (left > 0) & (kinds <= room).all(axis=1)
        if not fits.any():
            number, room = number + 1, limits.copy()
            fits = left > 0
        kind = int(np.argmax(np.where(fits, weights @ room, -1)))
        sequence[order[next_piece[kind]]] = number
        next_piece[kind] += 1
        left[kind] -= 1
        room = room - kinds[kind]
    return sequence


def pack_pieces(pieces: DataFrame, limits: tuple[int, int, int] = (MAX_TOKENS, MAX_SEGMENTS, MAX_TOKENS)
                ) -> DataFrame:
    """Input rows plus sequence_id and offset.

    ``pieces`` has piece (a number of its own for each row), length and
    loss_tokens; it's read twice, so it must be stored.  ``limits`` holds the tokens, pieces and loss-bearing
    tokens of a sequence; a piece beyond them is an error.
    """
    count, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, min(-(-count // GROUP_PIECES), tokens // (GROUP_SEQUENCES * limits[0])))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in any order; sorted, a repeated task packs them alike.
        rows = rows.sort_values(["length", "piece"], ignore_index=True)
        demands = np.column_stack([rows["length"], np.ones(len(rows)), rows["loss_tokens"]])
        if (demands > limits).any():
            raise ValueError("a piece exceeds the limits of a sequence")
        rows["sequence_id"] = key[0] * 2 ** 32 + fill_sequences(demands, np.array(limits, dtype=float))
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="_group")[schema.names]

    group = F.pmod(F.xxhash64("piece"), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(pack, schema)


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's pieces with their places; all columns are whole numbers.

    In plain text every token but a piece's first is predicted from the tokens
    before it, and so bears loss.  Repeated rows and rows without an id are
    packed like any other.
    """
    pieces = write_once(cut_documents(docs, tokenizer)
                        .withColumn("loss_tokens", F.col("length") - 1)
                        .withColumn("piece", F.monotonically_increasing_id()), "packing")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                      "sequence_id", "offset", "loss_tokens")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences; the tokenizer lies in $TOKENIZER_DIR."""
    return pack_texts(read_table(spark, tables_dir, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
