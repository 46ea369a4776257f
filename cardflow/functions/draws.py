"""Keyed pseudo-random draws.

A draw is a function of a tag and the transaction's identity, never of the
partitioning or the run: ``u(tag)`` is the first 8 hex digits of
``md5(tag|msg_id|pos)`` read as an integer and divided by 2^32, so it lies in
[0, 1).  ``msg_id`` is ``topic:partition:offset``.  Every sink that sees the
same record therefore sees the same enriched values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def msg_id(topic: str = "topic", partition: str = "partition",
           offset: str = "offset") -> Column:
    """The record identity as text, ``topic:partition:offset``."""
    return F.concat_ws(":", F.col(topic), F.col(partition), F.col(offset))


def keyed_draw(tag: str, pos: str = "pos", ident: Column | None = None) -> Column:
    """u(tag) in [0, 1) for the row's record identity and user position."""
    ident = msg_id() if ident is None else ident
    digest = F.md5(F.concat_ws("|", F.lit(tag), ident, F.col(pos)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
