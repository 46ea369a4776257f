"""Word splitting shared by the text operators.

Texts are handled as UTF-8 bytes: lower-casing bytes changes A-Z only, and
splitting them uses the six ASCII white-space characters only, so both follow
the operators' definitions exactly and run at C speed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII characters that are neither digits nor letters become spaces; every
# non-ASCII character stays part of its word.
_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

# The same word separators as a Java regular expression, for text in either case.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def utf8(text: str | None) -> bytes:
    """The text as UTF-8; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, case kept."""
    return utf8(text).split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of digits, letters and non-ASCII characters."""
    return utf8(text).lower().translate(_SEPARATORS).split()


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A join key that tells rows apart by id and text.

    Rows without an id, and different texts under one id, get keys of their own.
    Being a struct, the key is never null and joins like any value.
    """
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def unused_name(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that the DataFrame doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
