"""Form 101: the monthly trial balance by chapter, ledger account and side.

All measures are in roubles.  ``_rub`` takes accounts whose currency code is a
rouble code, ``_val`` the rouble value of all other accounts, ``_total`` both.
Balances of a group without balance rows stay NULL; missing turnover is 0.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.constants import LEDGER_WIDTH
from saldo.functions.dates import report_period
from saldo.functions.money import is_rouble, money
from saldo.functions.validity import overlaps
from saldo.operators.broadcast import bounded_broadcast
from saldo.operators.versions import latest_per_key

REPORT_KEYS = ["chapter", "ledger_account", "characteristic"]
MEASURES = [
    "balance_in_rub", "balance_in_val", "balance_in_total",
    "turn_deb_rub", "turn_deb_val", "turn_deb_total",
    "turn_cre_rub", "turn_cre_val", "turn_cre_total",
    "balance_out_rub", "balance_out_val", "balance_out_total",
]
REPORT_COLUMNS = ["from_date", "to_date", *REPORT_KEYS, *MEASURES]


def accounts_in_period(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Versions that touch the period by their bounds (an inverted one may still match)."""
    return accounts.where((F.col("data_actual_date") <= F.lit(hi)) & (F.col("data_actual_end_date") >= F.lit(lo)))


def chosen_accounts(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """One version per account: the latest-starting one that touches the period."""
    return latest_per_key(accounts_in_period(accounts, lo, hi), ["account_rk"], "data_actual_date")


def chapters_in_period(ledger: DataFrame, lo: date, hi: date) -> DataFrame:
    """(ledger_text, chapter, ledger_account_name): the latest chart version valid in the period."""
    sound = F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date"))
    valid = ledger.where(sound & overlaps(F.col("start_date"), F.col("end_date"), lo, hi)).select(
        F.col("ledger_account").cast("string").alias("ledger_text"), "chapter", "ledger_account_name", "start_date"
    )
    return latest_per_key(valid, ["ledger_text"], "start_date").drop("start_date")


def account_mapping(accounts: DataFrame, ledger: DataFrame, lo: date, hi: date) -> DataFrame:
    """Each reported account with its ledger account, chapter and currency class."""
    acc = chosen_accounts(accounts, lo, hi).withColumn(
        "ledger_account", F.substring(F.col("account_number"), 1, LEDGER_WIDTH)
    )
    chart = bounded_broadcast(chapters_in_period(ledger, lo, hi))
    joined = acc.join(chart, acc["ledger_account"] == chart["ledger_text"], "left")
    return joined.withColumn("mapped", F.col("ledger_text").isNotNull()).drop("ledger_text")


def _split(rub: Column, value: Column, name: str, zero_missing: bool) -> list[Column]:
    v = F.coalesce(value, F.lit(0)) if zero_missing else value
    return [
        money(F.sum(F.when(rub, v).otherwise(F.lit(0)))).alias(f"{name}_rub"),
        money(F.sum(F.when(~rub, v).otherwise(F.lit(0)))).alias(f"{name}_val"),
        money(F.sum(v)).alias(f"{name}_total"),
    ]


def report_measures(rub: Column, b_in: Column, deb: Column, cre: Column, b_out: Column) -> list[Column]:
    return (
        _split(rub, b_in, "balance_in", False)
        + _split(rub, deb, "turn_deb", True)
        + _split(rub, cre, "turn_cre", True)
        + _split(rub, b_out, "balance_out", False)
    )


def _balance_on(balances: DataFrame, day: date, name: str) -> DataFrame:
    return balances.where(F.col("on_date") == F.lit(day)).select(
        F.col("account_rk").alias(f"{name}_a"), F.col("balance_out_rub").alias(name)
    )


def period_facts(balances: DataFrame, turnover: DataFrame, periods: list[tuple[date, date]]) -> DataFrame:
    """Opening and closing balance and summed turnover per account and period (account_rk, from_date, to_date).

    Every row of the two marts is read once and counted in each period that it belongs to, however the periods overlap.
    """
    spans = F.array(*[F.struct(F.lit(lo).alias("from_date"), F.lit(hi).alias("to_date")) for lo, hi in periods])
    day = F.col("on_date")

    def numbers(belongs):
        """The numbers of the periods that a row belongs to: shorter keys than their dates."""
        return F.explode(F.array_compact(F.array(*[F.when(belongs(lo, hi), F.lit(i)) for i, (lo, hi) in enumerate(periods, 1)]))).alias("p")

    wanted = reduce(Column.__or__, [day.between(F.lit(lo), F.lit(hi)) for lo, hi in periods])
    ends = {d for lo, hi in periods for d in (lo - timedelta(days=1), hi)}
    moved = turnover.where(wanted).select(
        "account_rk", numbers(lambda lo, hi: day.between(F.lit(lo), F.lit(hi))),
        F.col("debet_amount_rub").alias("_deb"), F.col("credit_amount_rub").alias("_cre"))
    held = balances.where(day.isin(*ends)).select(
        "on_date", "account_rk", numbers(lambda lo, hi: day.isin(lo - timedelta(days=1), hi)), "balance_out_rub")
    period = F.element_at(spans, F.col("p"))
    held = held.select("account_rk", "p", F.when(day < period["from_date"], F.col("balance_out_rub")).alias("_bin"),
                       F.when(day == period["to_date"], F.col("balance_out_rub")).alias("_bout"))
    return moved.unionByName(held, allowMissingColumns=True).groupBy("account_rk", "p").agg(
        F.max("_bin").alias("_bin"), F.sum("_deb").alias("_deb"), F.sum("_cre").alias("_cre"), F.max("_bout").alias("_bout")
    ).select("account_rk", period["from_date"].alias("from_date"), period["to_date"].alias("to_date"), "_bin", "_deb", "_cre", "_bout")


def f101_periods(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
                 report_days) -> DataFrame:
    """Form 101 rows of the periods of several report dates (standard reading).

    Each account counts once a period; its turnover is summed before joining, so balances
    are not repeated per turnover day.
    """
    periods = sorted({report_period(r) for r in report_days})
    mapped = [account_mapping(accounts, ledger, lo, hi).select(
        F.lit(lo).alias("from_date"), F.lit(hi).alias("to_date"), "account_rk", "chapter", "ledger_account",
        F.col("char_type").alias("characteristic"), is_rouble(F.col("currency_code")).alias("_rub")) for lo, hi in periods]
    x = reduce(DataFrame.unionByName, mapped).join(period_facts(balances, turnover, periods), ["account_rk", "from_date", "to_date"], "left")
    return x.groupBy("from_date", "to_date", *REPORT_KEYS).agg(
        *report_measures(F.col("_rub"), F.col("_bin"), F.col("_deb"), F.col("_cre"), F.col("_bout"))
    ).select(*REPORT_COLUMNS)


def f101_period(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
                report_day: date) -> DataFrame:
    """Form 101 rows of the period of ``report_day``."""
    return f101_periods(accounts, ledger, balances, turnover, [report_day])


def f101_as_written(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
                    report_day: date) -> DataFrame:
    """Form 101 with the source's literal join multiplicities.

    Every version touching the period counts.  A version pairs with each chart
    row, of any dates, whose ledger account starts with the same first digit
    as the account number (one NULL-chapter pair when none); each pair then
    meets each turnover row of the period (one empty one when none).  With L
    chart rows and N turnover rows, turnover is counted L times and balances
    L x N times.  The multiplicities are computed as counts and multiplied in,
    instead of materialising the fan-out.
    """
    lo, hi = report_period(report_day)
    versions = accounts_in_period(accounts, lo, hi).select(
        "account_rk",
        F.substring(F.col("account_number"), 1, 1).alias("_first"),
        F.substring(F.col("account_number"), 1, LEDGER_WIDTH).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
        is_rouble(F.col("currency_code")).alias("_rub"),
    )
    chart = (
        ledger.select(F.substring(F.col("ledger_account").cast("string"), 1, 1).alias("_lf"), "chapter")
        .groupBy("_lf", "chapter").agg(F.count(F.lit(1)).alias("_l"))
    )
    t = (
        turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
        .groupBy(F.col("account_rk").alias("_ta"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("debet_amount_rub").alias("_deb"),
             F.sum("credit_amount_rub").alias("_cre"))
    )
    b_in = _balance_on(balances, lo - timedelta(days=1), "_bin")
    b_out = _balance_on(balances, hi, "_bout")
    chart_b = bounded_broadcast(chart)
    x = (
        versions.join(chart_b, versions["_first"] == chart_b["_lf"], "left")
        .join(t, versions["account_rk"] == t["_ta"], "left")
        .join(b_in, versions["account_rk"] == b_in["_bin_a"], "left")
        .join(b_out, versions["account_rk"] == b_out["_bout_a"], "left")
    )
    mult = "decimal(10,0)"
    L = F.coalesce(F.col("_l"), F.lit(1)).cast(mult)
    N = F.coalesce(F.col("_n"), F.lit(1)).cast(mult)
    out = x.groupBy(*REPORT_KEYS).agg(
        *report_measures(
            F.col("_rub"),
            (L * N).cast(mult) * F.col("_bin"),
            L * money(F.coalesce(F.col("_deb"), F.lit(0))),
            L * money(F.coalesce(F.col("_cre"), F.lit(0))),
            (L * N).cast(mult) * F.col("_bout"),
        )
    )
    return out.select(F.lit(lo).alias("from_date"), F.lit(hi).alias("to_date"), *REPORT_KEYS, *MEASURES)


def side_totals(report: DataFrame) -> DataFrame:
    """Per period, chapter and side: summed totals and the number of ledger accounts."""
    return report.groupBy("from_date", "to_date", "chapter", "characteristic").agg(
        money(F.sum("balance_in_total")).alias("balance_in"),
        money(F.sum("turn_deb_total")).alias("turn_deb"),
        money(F.sum("turn_cre_total")).alias("turn_cre"),
        money(F.sum("balance_out_total")).alias("balance_out"),
        F.count_distinct("ledger_account").alias("ledger_accounts"),
    )
