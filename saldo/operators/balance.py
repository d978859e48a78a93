"""The daily balance recurrence as one windowed pass.

For an account-day with a known side,

    asset:      bal(d) = coalesce(bal(d-1), 0) + debit(d) - credit(d)
    liability:  bal(d) = coalesce(bal(d-1), 0) - debit(d) + credit(d)

and any other side gives NULL.  A day without a valid version has no balance, so
the next day starts again from 0, as does the day after a NULL balance.

A balance changes only where a validity interval starts or money moves, so
one row stands for each such day and holds until the next one.  Intervals,
movements and opening balances meet in one window per account; days without
a movement are not shuffled or sorted.  An account has at most one movement a
day, so no task holds more rows of one account than the range has days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import money, side_sign

NET = "decimal(24,8)"


def roll_balances(intervals: DataFrame, movements: DataFrame, seed: DataFrame, lo: date) -> DataFrame:
    """Carry balances forward over the spans in which they do not change.

    ``intervals``: disjoint (account_rk, valid_from, valid_to, char_type) from ``lo`` on.
    ``movements``: one row at most per (on_date, account_rk) with ``debet_amount``,
    ``credit_amount``, ``debet_amount_rub``, ``credit_amount_rub``.
    ``seed``: (account_rk, balance_out, balance_out_rub) of day ``lo - 1``.
    Returns account_rk, valid_from, valid_to, char_type, balance_out, balance_out_rub.
    """
    def net(suffix: str):
        parts = [F.coalesce(f"{side}_amount{suffix}", F.lit(0)).cast("decimal(23,8)") for side in ("debet", "credit")]
        return (parts[0] - parts[1]).cast(NET)

    def interval(until, side, sign):
        return F.struct(until.alias("until"), side.alias("char_type"), sign.cast("int").alias("sign"))

    # The opening balance is an interval of one day, on which the whole balance moves.
    before = F.lit(lo - timedelta(days=1))
    opening = seed.select("account_rk", before.alias("day"), interval(before, F.lit(None).cast("string"), F.lit(1)).alias("starts"),
                          *[F.coalesce(c, F.lit(0)).cast(NET).alias(n) for c, n in (("balance_out", "net"), ("balance_out_rub", "net_rub"))])
    started = intervals.select("account_rk", F.col("valid_from").alias("day"),
                               interval(F.col("valid_to"), F.col("char_type"), side_sign(F.col("char_type"))).alias("starts"))
    moved = movements.select("account_rk", F.col("on_date").alias("day"), net("").alias("net"), net("_rub").alias("net_rub"))
    rows = opening.unionByName(started, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
    rows = rows.withColumn("moves", F.col("starts").isNull())

    by_day = Window.partitionBy("account_rk").orderBy("day", "moves")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("held", F.last("starts", ignorenulls=True).over(so_far)).where(F.col("day") <= F.col("held.until"))
    last = F.lag("held").over(by_day)
    carries = F.coalesce((F.date_add(last["until"], 1) == F.col("day")) & last["sign"].isNotNull(), F.lit(False))
    rows = rows.select("account_rk", "day", "moves", "held", (~F.col("moves") & ~carries).alias("anew"),
                       F.date_sub(F.lead("day").over(by_day), 1).alias("next"),
                       *[F.coalesce(F.col("held.sign") * F.col(c), F.lit(0)).cast(NET).alias(c) for c in ("net", "net_rub")])

    # A balance is the account's sum so far less the sum before its balance last started anew.
    totals = rows.select("*", *[F.sum(c).over(so_far).alias(f"{c}_sum") for c in ("net", "net_rub")])

    def balance(c: str):
        return money(F.col(f"{c}_sum") - F.last(F.when(F.col("anew"), F.col(f"{c}_sum") - F.col(c)), ignorenulls=True).over(so_far))

    spans = totals.select("account_rk", F.col("day").alias("valid_from"), F.least("next", "held.until").alias("valid_to"), "held.char_type",
                          *[F.when(F.col("held.sign").isNotNull(), balance(c)).alias(n) for c, n in (("net", "balance_out"), ("net_rub", "balance_out_rub"))])
    return spans.where((F.col("valid_from") >= F.lit(lo)) & (F.col("valid_from") <= F.col("valid_to")))
