"""The source's literal turnover arithmetic, kept for reconciliation.

Differences from the standard reading: all four measures are booked under the
credit account; a posting is counted once per account version matching either
leg (so a normal posting is summed twice); and the rate is the day's rate of
*any* currency, applied only when the paired version's currency code equals
the leg account's code.  A kept posting naming an account with several
versions makes the job fail, as the source's scalar lookup does.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.constants import MONEY
from saldo.functions.money import money, rate_or_one
from saldo.operators.broadcast import bounded_broadcast
from saldo.operators.rates import rate_versions_by_day
from saldo.plans.turnover import kept_postings


def any_rate_per_day(rates: DataFrame, lo: date, hi: date) -> DataFrame:
    """(on_date, any_rate): the valid version with the latest start, then lowest currency_rk."""
    v = rate_versions_by_day(rates, lo, hi)
    order = F.struct(F.col("data_actual_date"), (-F.col("currency_rk")).alias("neg_currency"))
    return v.groupBy("on_date").agg(F.max_by(F.col("reduced_cource"), order).alias("any_rate"))


def turnover_as_written(postings: DataFrame, accounts: DataFrame, rates: DataFrame, lo: date, hi: date) -> DataFrame:
    kept = kept_postings(postings, accounts, lo, hi)
    # Repeated (day, credit, debit) postings share every factor below: pre-sum them.
    grouped = kept.groupBy("oper_date", "credit_account_rk", "debet_account_rk").agg(
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum("debet_amount")).alias("debet_amount"),
    )
    lookup = accounts.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("n"), F.min("currency_code").alias("code")
    )
    c = lookup.select(F.col("account_rk").alias("_ca"), F.col("n").alias("_cn"), F.col("code").alias("_cc"))
    d = lookup.select(F.col("account_rk").alias("_da"), F.col("n").alias("_dn"), F.col("code").alias("_dc"))
    g = (
        grouped.join(c, grouped["credit_account_rk"] == c["_ca"], "left")
        .join(d, grouped["debet_account_rk"] == d["_da"], "left")
    )
    fail = F.raise_error(F.lit("an account named by a kept posting has several versions"))
    c_code = F.when(F.coalesce(F.col("_cn"), F.lit(0)) > 1, fail).otherwise(F.col("_cc"))
    d_code = F.when(F.coalesce(F.col("_dn"), F.lit(0)) > 1, fail).otherwise(F.col("_dc"))
    g = g.withColumn("_cc", c_code).withColumn("_dc", d_code)
    # Versions paired with the posting: the credit account's, then the debit
    # account's unless it is the same account; one empty pair when neither exists.
    pairs = F.array_compact(F.array(
        F.when(F.col("_ca").isNotNull(), F.struct(F.col("_cc").alias("code"))),
        F.when(F.col("_da").isNotNull() & (F.col("debet_account_rk") != F.col("credit_account_rk")),
               F.struct(F.col("_dc").alias("code"))),
    ))
    empty = F.array(F.struct(F.lit(None).cast("string").alias("code")))
    g = g.withColumn("_pair", F.explode(F.when(F.size(pairs) > 0, pairs).otherwise(empty)))
    rate = bounded_broadcast(any_rate_per_day(rates, lo, hi))
    g = g.join(rate, g["oper_date"] == rate["on_date"], "left").drop("on_date")
    r = rate_or_one(F.col("any_rate"))
    one = F.lit(1).cast("decimal(14,8)")
    credit_rate = F.when(F.col("_pair.code") == F.col("_cc"), r).otherwise(one)
    debit_rate = F.when(F.col("_pair.code") == F.col("_dc"), r).otherwise(one)
    out = g.groupBy(F.col("oper_date").alias("on_date"), F.col("credit_account_rk").alias("account_rk")).agg(
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum(F.col("credit_amount").cast(MONEY) * credit_rate)).alias("credit_amount_rub"),
        money(F.sum("debet_amount")).alias("debet_amount"),
        money(F.sum(F.col("debet_amount").cast(MONEY) * debit_rate)).alias("debet_amount_rub"),
    )
    return out
