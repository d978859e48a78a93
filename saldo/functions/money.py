"""Money arithmetic: exact decimals, one rounding on store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.constants import ASSET, LIABILITY, MONEY, RATE, ROUBLE_CODES


def money(c: Column) -> Column:
    """Store a value as decimal(23,8); halves round away from zero, overflow fails."""
    return c.cast(MONEY)


def rate_or_one(rate: Column) -> Column:
    """A missing rate means 1; kept at decimal(14,8) so products stay exact."""
    return F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE))


def money_product(amount: Column, rate: Column) -> Column:
    """amount x rate rounded once to 8 decimals.

    decimal(23,8) x decimal(14,8) is decimal(38,16) and exact; any wider operand
    would make Spark drop scale before the final rounding.
    """
    return money(amount.cast(MONEY) * rate.cast(RATE))


def is_rouble(code: Column) -> Column:
    return code.isin(*ROUBLE_CODES)


def currency_class(code: Column) -> Column:
    return F.when(is_rouble(code), F.lit("rub")).otherwise(F.lit("val"))


def side_sign(side: Column) -> Column:
    """+1 for an asset, -1 for a liability, NULL for any other side text."""
    return F.when(side == F.lit(ASSET), F.lit(1)).when(side == F.lit(LIABILITY), F.lit(-1))


def signed_movement(side: Column, debit: Column, credit: Column) -> Column:
    """Asset: debit - credit; liability: credit - debit; other sides: NULL."""
    return side_sign(side) * (F.coalesce(debit, F.lit(0)) - F.coalesce(credit, F.lit(0)))
