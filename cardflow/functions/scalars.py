"""Column expressions for enrichment, all built-in and codegen-friendly.

Each returns null when any input is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.draws import keyed_draw

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def derive_user_id(username: Column, draw: Column | None = None) -> Column:
    """User name followed by a keyed integer 0..1000 (rounded half up)."""
    draw = keyed_draw("user") if draw is None else draw
    return F.concat(username, F.round(draw * 1000, 0).cast("int").cast("string"))


def derive_product_id(product_id: Column, draw: Column | None = None) -> Column:
    """Product id followed by a keyed integer 0..100 (rounded half up)."""
    draw = keyed_draw("product") if draw is None else draw
    return F.concat(product_id, F.round(draw * 100, 0).cast("int").cast("string"))


def scale_amount(amount: Column, draw: Column | None = None) -> Column:
    """The amount times a keyed factor in [0, 1), rounded half up to cents."""
    draw = keyed_draw("amount") if draw is None else draw
    return F.round(draw * amount, 2)


def pick_card_type(candidates: Column, draw: Column | None = None) -> Column:
    """Candidate number floor(u * n) of the n candidates; null for null or empty lists."""
    draw = keyed_draw("card") if draw is None else draw
    n = F.size(candidates)
    return F.when(
        candidates.isNotNull() & (n > 0),
        F.get(candidates, F.floor(draw * n).cast("int")))


def utc_datetime(epoch_seconds: Column) -> Column:
    """Epoch seconds as a time-zone-free UTC wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", epoch_seconds.cast("bigint"), epoch)


def format_tran_date(epoch_seconds: Column) -> Column:
    """Epoch seconds as UTC text 'yyyy-MM-dd HH:mm:ss', whatever the session zone."""
    return F.date_format(utc_datetime(epoch_seconds), DATE_FORMAT)


def tran_year(epoch_seconds: Column) -> Column:
    """The UTC calendar year of epoch seconds, as an integer."""
    return F.year(utc_datetime(epoch_seconds)).cast("int")


def year_of_date_text(tran_date: Column) -> Column:
    """The year of a stored 'yyyy-MM-dd HH:mm:ss' text: its first four characters."""
    return F.substring(tran_date, 1, 4).try_cast("int")


def email_key(email: Column | str) -> Column:
    """An address as it is compared: without outer white space of any kind, in lower case."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
