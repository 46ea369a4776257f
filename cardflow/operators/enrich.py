"""Enrichment of flat user rows into transaction, archive and detail rows.

Every random-looking value is a keyed draw on the row's identity, so a row
gets the same values in every sink, job and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import scalars
from cardflow.functions.draws import keyed_draw
from cardflow.schema import ARCHIVE_COLUMNS, DETAIL_COLUMNS, RECORD_KEY, SECRET_COLUMNS

_RENAMES = {"first": "first_name", "last": "last_name"}


def enrich_transactions(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 30 archive columns: renamed names, derived ids, scaled amount, one card, a date."""
    keep = list(RECORD_KEY) if keep is None else keep
    derived = {
        "user_id": scalars.derive_user_id(F.col("username")),
        "tran_card_type": scalars.pick_card_type(F.col("tran_card_type")),
        "product_id": scalars.derive_product_id(F.col("product_id")),
        "tran_amount": scalars.scale_amount(F.col("tran_amount")),
        "tran_date": scalars.format_tran_date(F.col("registered")),
    }
    sources = {v: k for k, v in _RENAMES.items()}
    cols = []
    for name in ARCHIVE_COLUMNS:
        if name in derived:
            cols.append(derived[name].alias(name))
        else:
            cols.append(F.col(sources.get(name, name)).alias(name))
    return flat.select(*keep, "pos", *cols)


def derive_ids_and_amount(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw user name, product id and amount beside their derived values."""
    keep = list(RECORD_KEY) if keep is None else keep
    return flat.select(
        *keep, "pos",
        F.col("username"),
        F.col("product_id").alias("product_id_raw"),
        F.col("tran_amount").alias("amount_raw"),
        scalars.derive_user_id(F.col("username")).alias("user_id"),
        scalars.derive_product_id(F.col("product_id")).alias("product_id"),
        scalars.scale_amount(F.col("tran_amount")).alias("tran_amount"),
    )


def pick_card_type(exploded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The candidate list as parsed beside the chosen card type."""
    keep = list(RECORD_KEY) if keep is None else keep
    return exploded.select(
        *keep, "pos",
        F.col("tran_card_type").alias("candidates"),
        scalars.pick_card_type(F.col("tran_card_type")).alias("tran_card_type"))


def tran_date_and_year(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Registration seconds as UTC text and calendar year."""
    keep = list(RECORD_KEY) if keep is None else keep
    return flat.select(
        *keep, "pos", "registered",
        scalars.format_tran_date(F.col("registered")).alias("tran_date"),
        scalars.tran_year(F.col("registered")).alias("tran_year"))


def project_detail_rows(enriched: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 13 detail columns plus the UTC year of registration."""
    keep = list(RECORD_KEY) if keep is None else keep
    return enriched.select(
        *keep, "pos", *DETAIL_COLUMNS,
        scalars.tran_year(F.col("registered")).alias("tran_year"))


def without_columns(enriched: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Archive rows without the given columns (credentials and PPS by default)."""
    drop = SECRET_COLUMNS if drop is None else drop
    return enriched.select(*[c for c in enriched.columns if c not in set(drop)])


def sample_transactions(enriched: DataFrame, fraction: float = 0.01,
                        keep: list[str] | None = None) -> DataFrame:
    """A reproducible sample: rows whose keyed draw 'sample' is below the fraction."""
    keep = list(RECORD_KEY) if keep is None else keep
    return enriched.where(keyed_draw("sample") < F.lit(fraction)).select(
        *keep, "pos", "user_id", "nationality", "tran_card_type", "product_id",
        "tran_amount", "tran_date")
