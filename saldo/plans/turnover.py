"""Daily account turnover (debits and credits per account and day).

Standard reading: every kept posting is split into a credit leg on its
credit account and a debit leg on its debit account.  Legs are summed per
account-day *before* the currency and rate lookups, so a hot account reduces
to one row per day ahead of any join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.constants import MONEY
from saldo.functions.money import money, money_product
from saldo.operators.broadcast import BROADCAST_RANGE_LIMIT, bounded_broadcast
from saldo.operators.rates import daily_rates, with_rate
from saldo.operators.versions import account_intervals
from saldo.session import checkpointed


def postings_between(postings: DataFrame, lo: date, hi: date) -> DataFrame:
    return postings.where(F.col("oper_date").between(F.lit(lo), F.lit(hi)))


def _valid_that_day(days: DataFrame, accounts: DataFrame, how: str, account: str = "account_rk") -> DataFrame:
    """Join rows with an ``on_date`` to the versions of ``account`` that are valid on it."""
    a = accounts.select(F.col("account_rk").alias("_a"), "data_actual_date", "data_actual_end_date", "currency_rk")
    return days.join(a, (days[account] == a["_a"]) & (a["data_actual_date"] <= days["on_date"])
                     & (a["data_actual_end_date"] >= days["on_date"]), how)


def _ranges(missing: DataFrame) -> DataFrame:
    """The first and last (on_date, account_rk) of each account in ``missing``.

    There are far fewer accounts than account-days, so these can be sent to all postings where the
    days cannot; then only postings within a range are shuffled to look at the day itself.
    """
    return bounded_broadcast(missing.groupBy("account_rk").agg(F.min("on_date").alias("first"), F.max("on_date").alias("last")),
                             BROADCAST_RANGE_LIMIT)


def postings_with_validity(postings: DataFrame, accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Postings of [lo, hi] with, per leg, whether its account has a version valid
    that day (``credit_valid``, ``debet_valid``).

    Versions are looked up once per day and account.  The pairs without one are
    checkpointed, and only postings that may meet one are joined to them.
    """
    p = postings_between(postings, lo, hi)
    touched = p.select(F.col("oper_date").alias("on_date"),
                       F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk")).distinct()
    missing = checkpointed(_valid_that_day(touched, accounts, "left_anti"))
    ranges, near = _ranges(missing), F.lit(False)
    for side in ("credit", "debet"):
        p = p.join(ranges.toDF(f"_{side}", f"_{side}_first", f"_{side}_last"), F.col(f"{side}_account_rk") == F.col(f"_{side}"), "left")
        near = near | F.coalesce(F.col("oper_date").between(F.col(f"_{side}_first"), F.col(f"_{side}_last")), F.lit(False))
    sound = p.where(~near).select(*postings.columns, F.lit(True).alias("credit_valid"), F.lit(True).alias("debet_valid"))
    out = p.where(near).select(*postings.columns)
    for side in ("credit", "debet"):
        m = missing.select(F.col("on_date").alias("_d"), F.col("account_rk").alias("_m"))
        out = out.join(m, (F.col("oper_date") == F.col("_d")) & (F.col(f"{side}_account_rk") == F.col("_m")), "left")
        out = out.withColumn(f"{side}_valid", F.col("_m").isNull()).drop("_d", "_m")
    return sound.unionByName(out)


def kept_postings(postings: DataFrame, accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Postings of [lo, hi] where at least one of the two accounts is valid that day."""
    return postings_with_validity(postings, accounts, lo, hi).where(F.col("credit_valid") | F.col("debet_valid"))


TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def _all_legs(postings: DataFrame) -> DataFrame:
    """Both legs of every posting, each with the account on the other side."""
    zero = F.lit(0).cast(MONEY)
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other_rk"),
                 F.coalesce(F.col("credit_amount"), zero).alias("credit_amount"), zero.alias("debet_amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other_rk"),
                 zero.alias("credit_amount"), F.coalesce(F.col("debet_amount"), zero).alias("debet_amount")),
    )
    return postings.select(F.col("oper_date").alias("on_date"), F.explode(legs).alias("l")).select(
        "on_date", "l.account_rk", "l.other_rk", "l.credit_amount", "l.debet_amount")


def _summed(legs: DataFrame) -> DataFrame:
    return legs.groupBy("on_date", "account_rk").agg(
        money(F.sum("credit_amount")).alias("credit_amount"), money(F.sum("debet_amount")).alias("debet_amount"))


def turnover_sums(postings: DataFrame, accounts: DataFrame, lo: date, hi: date, only: DataFrame | None = None) -> DataFrame:
    """Exact currency sums per (on_date, account_rk) of the kept postings' legs, with the
    currency of the account's valid version (NULL when it has none).

    A leg on an account with a valid version always counts, since its posting
    is kept; so all legs are summed per account-day first (combined map-side,
    which reduces a busy account to one row per day and task) and versions are
    looked up on those sums.  Only legs on account-days without a valid
    version need the posting-level test of the other leg's account.

    ``only`` (account_rk), if given, names the accounts whose sums are wanted; no other leg is shuffled.
    """
    legs = _all_legs(postings_between(postings, lo, hi))
    if only is not None:
        legs = legs.join(only, "account_rk", "left_semi")
    versions = account_intervals(accounts, lo, hi).select(F.col("account_rk").alias("_a"), "valid_from", "valid_to", "currency_rk")
    sums = _summed(legs)
    # The intervals of an account are disjoint, so each sum meets one version at most.
    matched = checkpointed(sums.join(versions, (sums["account_rk"] == versions["_a"]) & sums["on_date"].between(
        versions["valid_from"], versions["valid_to"]), "left").withColumn("valid", F.col("_a").isNotNull()).drop("_a", "valid_from", "valid_to"))
    missing = matched.where("not valid").select("on_date", "account_rk")
    ranges = _ranges(missing)
    # A semi join, since Spark would move the next one below an inner join and so shuffle all legs.
    near = legs.join(ranges, (legs["account_rk"] == ranges["account_rk"]) & legs["on_date"].between(ranges["first"], ranges["last"]), "left_semi")
    orphans = _valid_that_day(near.join(missing, ["on_date", "account_rk"], "left_semi"), accounts, "left_semi", "other_rk")
    return matched.where("valid").drop("valid").unionByName(
        _summed(orphans).withColumn("currency_rk", F.lit(None).cast("bigint")))


def turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame, lo: date, hi: date, only: DataFrame | None = None) -> DataFrame:
    """Turnover mart rows for every day of [lo, hi]; days without kept postings have none.

    Sums are exact; the rouble columns multiply each sum by the day's rate of
    the account's currency (1 when the account or its rate is unknown) and
    round once to 8 decimals.  ``only`` is as in :func:`turnover_sums`.
    """
    priced = with_rate(turnover_sums(postings, accounts, lo, hi, only), bounded_broadcast(daily_rates(rates, lo, hi)))
    return priced.select(
        "on_date", "account_rk",
        "credit_amount", money_product(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
        "debet_amount", money_product(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"),
    )
