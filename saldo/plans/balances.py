"""Opening balances and the daily balance mart."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import money_product
from saldo.functions.validity import valid_closed
from saldo.operators.balance import roll_balances
from saldo.operators.broadcast import bounded_broadcast
from saldo.operators.rates import daily_rates, with_rate
from saldo.operators.versions import account_intervals, latest_per_key

BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]


def opening_balance(balances: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Supplied balances dated ``day``, converted at that day's rate of their own currency."""
    rows = balances.where(F.col("on_date") == F.lit(day))
    priced = with_rate(rows, bounded_broadcast(daily_rates(rates, day, day)))
    return priced.select(
        "on_date", "account_rk", "balance_out",
        money_product(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


def opening_balance_as_written(balances: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Every supplied balance stamped ``day``, priced with closed-interval rates.

    A rate version with a NULL end never applies here.  Two stamped rows of one
    account break the (on_date, account_rk) key, and evaluation fails.
    """
    r = latest_per_key(
        rates.where(valid_closed(F.col("data_actual_date"), F.col("data_actual_end_date"), day))
        .select("currency_rk", "data_actual_date", "reduced_cource"),
        ["currency_rk"], "data_actual_date",
    ).select(F.lit(day).alias("on_date"), "currency_rk", "reduced_cource")
    stamped = balances.select(F.lit(day).alias("on_date"), "account_rk", "currency_rk", "balance_out")
    per_account = F.count(F.lit(1)).over(Window.partitionBy("account_rk"))
    checked = stamped.withColumn(
        "balance_out",
        F.when(per_account > 1, F.raise_error(F.lit(f"duplicate (on_date, account_rk) when seeding {day}")))
        .otherwise(F.col("balance_out")),
    )
    priced = with_rate(checked, bounded_broadcast(r))
    return priced.select(
        "on_date", "account_rk", "balance_out",
        money_product(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


def balance_spans(seed: DataFrame, accounts: DataFrame, turnover: DataFrame, lo: date, hi: date) -> DataFrame:
    """Balances of [lo, hi] from those of ``lo - 1`` (``seed``) and the turnover mart, one row per
    account and span of days (valid_from, valid_to) in which its balance and version stay the same.
    """
    prev = seed.where(F.col("on_date") == F.lit(lo - timedelta(days=1)))
    return roll_balances(account_intervals(accounts, lo, hi), turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))), prev, lo)


def balances_on(spans: DataFrame, days: list[date]) -> DataFrame:
    """Balance rows of a few ``days`` out of :func:`balance_spans`."""
    held = F.filter(F.array(*map(F.lit, days)), lambda day: day.between(F.col("valid_from"), F.col("valid_to")))
    return spans.select(F.explode(held).alias("on_date"), *BALANCE_COLUMNS[1:])


def balances_between(seed: DataFrame, accounts: DataFrame, turnover: DataFrame, lo: date, hi: date) -> DataFrame:
    """Daily balances of [lo, hi]: one row per account and day with a valid version (the latest starting one)."""
    spans = balance_spans(seed, accounts, turnover, lo, hi)
    return spans.select(F.explode(F.sequence("valid_from", "valid_to")).alias("on_date"), *BALANCE_COLUMNS[1:])
