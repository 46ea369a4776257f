"""Exact money sums.

Double sums depend on the order rows arrive in, which differs between runs,
partitionings and engines.  Amounts carry cents, so they are summed as
decimals and only the total is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any 2-decimal amount a double can hold to cents, with room
# for the sum to grow ten more digits.
MONEY = "decimal(28,2)"


def money_parts(amount: Column) -> tuple[Column, Column]:
    """Two aggregates: the exact decimal sum, and the plain double sum where that isn't enough.

    The second is null unless an amount is one that no decimal can hold,
    infinite or beyond 26 digits.
    """
    finite = ~(F.isnan(amount) | (F.abs(amount) == float("inf")))
    money = F.when(finite, amount).try_cast(MONEY)
    has_other = F.max(F.when(amount.isNotNull() & money.isNull(), F.lit(1))) == 1
    return F.sum(money), F.when(has_other, F.sum(amount))


def money_total(plain: Column, exact: Column) -> Column:
    """The total as a double: the plain sum where there is one, else the exact sum."""
    return F.coalesce(plain, exact.cast("double"))


def money_sum(amount: Column) -> Column:
    """Exact decimal sum of the non-null amounts, as a double; null when none.

    An amount that no decimal can hold turns its group's total into the plain
    double sum, so no amount is left out.
    """
    exact, plain = money_parts(amount)
    return money_total(plain, exact)
