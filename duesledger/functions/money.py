"""Exact decimal amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesledger.schemas import AMOUNT, FEE


def per_member_amount(rate: Column, limit: Decimal = Decimal("99.95")) -> Column:
    """A rate as a per-member amount: one decimal, halves away from zero.

    Amounts are stored as decimal(3,1); a rate whose rounded value does not
    fit (``|rate| >= limit``) fails the query instead of becoming NULL.
    ``F.round`` on a decimal rounds half up, which for decimals means away
    from zero, so 2.25 becomes 2.3 and -2.25 becomes -2.3.
    """
    message = F.concat(
        F.lit("per-member rate "), rate.cast("string"), F.lit(" does not fit decimal(3,1)")
    )
    return F.when(F.abs(rate) >= F.lit(limit), F.raise_error(message)).otherwise(
        F.round(rate, 1).cast(FEE)
    )


def zero_fee() -> Column:
    return F.lit(Decimal("0.0")).cast(FEE)


def zero_amount() -> Column:
    return F.lit(Decimal("0.0")).cast(AMOUNT)


def as_amount(col: Column) -> Column:
    """Widen a sum of per-member amounts to the statement's decimal(18,1)."""
    return col.cast(AMOUNT)
