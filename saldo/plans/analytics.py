"""Reports and checks over the feeds and marts.

Each function takes cleaned feeds or mart rows as DataFrames and returns one
result table; none collects data to the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.constants import ASSET, LEDGER_WIDTH, LIABILITY, MONEY
from saldo.functions.money import currency_class, is_rouble, money, side_sign
from saldo.functions.validity import valid_closed, valid_open
from saldo.operators.broadcast import bounded_broadcast
from saldo.operators.rates import daily_rates, rate_versions_by_day
from saldo.operators.versions import (
    account_days,
    account_intervals,
    account_versions_on,
    day_spine,
    latest_per_key,
    overlapping_keys,
    version_days_open,
    versions_touching,
)
from saldo.plans.f101 import account_mapping, accounts_in_period
from saldo.plans.turnover import kept_postings, postings_with_validity


def _days_frame(spark, lo: date, hi: date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("on_date"))


# ------------------------------------------------------------------ balances

def balance_as_of(seed: DataFrame, balances: DataFrame, day: date) -> DataFrame:
    """Each account's latest balance row dated on or before ``day``."""
    cand = seed.unionByName(balances).where(F.col("on_date") <= F.lit(day))
    last = latest_per_key(cand, ["account_rk"], "on_date")
    return last.select("account_rk", F.col("on_date").alias("as_of"), "balance_out", "balance_out_rub")


def roll_forward_check(seed: DataFrame, accounts: DataFrame, turnover: DataFrame, balances: DataFrame,
                       lo: date, hi: date) -> DataFrame:
    """Closing balance against opening plus signed turnover, per account with balance rows.

    ``difference`` is 0 whenever ``gap_days`` is 0; a gap or unknown side
    resets the carried balance, which shows here as a difference.
    """
    n_days = (hi - lo).days + 1
    spine = account_days(accounts, lo, hi).select("on_date", "account_rk", "char_type")
    t = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    mv = (
        spine.join(t, ["on_date", "account_rk"], "left")
        .groupBy("account_rk")
        .agg(F.sum(side_sign(F.col("char_type")) * (F.coalesce(F.col("debet_amount_rub"), F.lit(0))
                                                   - F.coalesce(F.col("credit_amount_rub"), F.lit(0))))
             .alias("_mv"))
    )
    b = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    per = b.groupBy("account_rk").agg(
        F.count(F.col("balance_out")).alias("_known_days"),
        F.max_by(F.col("balance_out_rub"), F.col("on_date")).alias("_last"),
        F.max("on_date").alias("_last_day"),
    )
    opening = seed.where(F.col("on_date") == F.lit(lo - timedelta(days=1))).select(
        "account_rk", F.col("balance_out_rub").alias("_open"))
    x = per.join(opening, "account_rk", "left").join(mv, "account_rk", "left")
    opening_v = money(F.coalesce(F.col("_open"), F.lit(0)))
    movement = money(F.coalesce(F.col("_mv"), F.lit(0)))
    closing = F.when(F.col("_last_day") == F.lit(hi), F.col("_last")).cast(MONEY)
    return x.select(
        "account_rk",
        opening_v.alias("opening"),
        movement.alias("movement"),
        closing.alias("closing"),
        (F.lit(n_days) - F.col("_known_days")).cast("bigint").alias("gap_days"),
        money(closing - opening_v - movement).alias("difference"),
    )


def balance_sheet(accounts: DataFrame, balances: DataFrame, lo: date, hi: date) -> DataFrame:
    """Per day: rouble totals of asset and liability balances, and their difference."""
    spine = account_days(accounts, lo, hi).select("on_date", "account_rk", "char_type")
    b = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).join(spine, ["on_date", "account_rk"], "left")
    asset = money(F.coalesce(F.sum(F.when(F.col("char_type") == F.lit(ASSET), F.col("balance_out_rub"))), F.lit(0)))
    liab = money(F.coalesce(F.sum(F.when(F.col("char_type") == F.lit(LIABILITY), F.col("balance_out_rub"))),
                            F.lit(0)))
    return b.groupBy("on_date").agg(
        asset.alias("asset_total"),
        liab.alias("liability_total"),
        money(asset - liab).alias("difference"),
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(~F.coalesce(F.col("char_type").isin(ASSET, LIABILITY), F.lit(False))).alias("unknown_side"),
    )


def dormant(accounts: DataFrame, turnover: DataFrame, balances: DataFrame, lo: date, hi: date) -> DataFrame:
    """Accounts valid on every day of [lo, hi] with no turnover in it."""
    n_days = (hi - lo).days + 1
    spine = account_days(accounts, lo, hi)
    full = spine.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("_days"),
        F.max_by(F.col("account_number"), F.col("on_date")).alias("_number"),
    ).where(F.col("_days") == n_days)
    moved = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).select("account_rk")
    idle = full.join(moved, "account_rk", "left_anti")
    closing = balances.where(F.col("on_date") == F.lit(hi)).select("account_rk", "balance_out_rub")
    return idle.join(closing, "account_rk", "left").select(
        "account_rk", F.substring(F.col("_number"), 1, LEDGER_WIDTH).alias("ledger_account"), "balance_out_rub")


def currency_positions(accounts: DataFrame, balances: DataFrame, lo: date, hi: date) -> DataFrame:
    """Foreign-currency balances per day, currency and side."""
    spine = account_days(accounts, lo, hi).where(~is_rouble(F.col("currency_code"))).select(
        "on_date", "account_rk", "currency_rk", F.col("char_type").alias("characteristic"))
    b = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    return b.join(spine, ["on_date", "account_rk"], "inner").groupBy("on_date", "currency_rk", "characteristic").agg(
        money(F.sum("balance_out")).alias("balance_out"),
        money(F.sum("balance_out_rub")).alias("balance_out_rub"),
        F.count(F.lit(1)).alias("accounts"),
    )


def negative_balances(accounts: DataFrame, balances: DataFrame, lo: date, hi: date) -> DataFrame:
    """Accounts whose balance went below zero, with the first and the lowest day."""
    spine = account_days(accounts, lo, hi).select("on_date", "account_rk", "char_type")
    neg = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi)) & (F.col("balance_out") < 0))
    x = neg.join(spine, ["on_date", "account_rk"], "left")
    return x.groupBy("account_rk").agg(
        F.min("on_date").alias("first_day"),
        F.min_by(F.col("char_type"), F.col("on_date")).alias("characteristic"),
        F.count(F.lit(1)).alias("negative_days"),
        F.min("balance_out").alias("lowest_balance"),
        F.min_by(F.col("on_date"), F.struct(F.col("balance_out"), F.col("on_date"))).alias("lowest_day"),
    )


def daily_statement(seed: DataFrame, turnover: DataFrame, balances: DataFrame, lo: date, hi: date) -> DataFrame:
    """Opening, debits, credits and closing per account-day with movement and a balance row."""
    t = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    today = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).select(
        "on_date", "account_rk", F.col("balance_out").alias("closing"), F.col("balance_out_rub").alias("closing_rub"))
    prev = seed.unionByName(balances).select(
        F.date_add(F.col("on_date"), 1).alias("on_date"), "account_rk",
        F.col("balance_out").alias("opening"), F.col("balance_out_rub").alias("opening_rub"))
    x = t.join(today, ["on_date", "account_rk"], "inner").join(prev, ["on_date", "account_rk"], "left")
    return x.select(
        "account_rk", "on_date", "opening", F.col("debet_amount").alias("debit"), F.col("credit_amount").alias("credit"),
        "closing", "opening_rub", F.col("debet_amount_rub").alias("debit_rub"),
        F.col("credit_amount_rub").alias("credit_rub"), "closing_rub",
    )


def opening_currency_mismatch(balances: DataFrame, accounts: DataFrame, day: date) -> DataFrame:
    """Opening balances whose account is unknown, whose currency is missing, or differs from the account's."""
    b = balances.where(F.col("on_date") == F.lit(day))
    v = account_versions_on(b.select("on_date", "account_rk").distinct(), accounts).select(
        "account_rk", F.col("currency_rk").alias("account_currency_rk"), F.lit(True).alias("_known"))
    x = b.join(v, "account_rk", "left")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("currency_rk").isNull(), F.lit("missing_currency"))
        .when(F.col("currency_rk") != F.col("account_currency_rk"), F.lit("mismatch"))
    )
    return x.select("account_rk", F.col("currency_rk").alias("balance_currency_rk"), "account_currency_rk",
                    problem.alias("problem")).where(F.col("problem").isNotNull())


# ------------------------------------------------------------------ turnover

def daily_totals(postings: DataFrame, accounts: DataFrame, turnover: DataFrame, lo: date, hi: date) -> DataFrame:
    """Per day: kept postings and the day's rouble debit and credit turnover."""
    counts = kept_postings(postings, accounts, lo, hi).groupBy(F.col("oper_date").alias("on_date")).agg(
        F.count(F.lit(1)).alias("postings"))
    sums = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).groupBy("on_date").agg(
        money(F.sum("debet_amount_rub")).alias("debit_rub"), money(F.sum("credit_amount_rub")).alias("credit_rub"))
    x = counts.join(sums, "on_date", "left")
    debit = money(F.coalesce(F.col("debit_rub"), F.lit(0)))
    credit = money(F.coalesce(F.col("credit_rub"), F.lit(0)))
    return x.select("on_date", "postings", debit.alias("debit_rub"), credit.alias("credit_rub"),
                    money(debit - credit).alias("difference"))


def monthly_turnover(turnover: DataFrame) -> DataFrame:
    """Daily turnover rolled up to calendar months."""
    return turnover.groupBy("account_rk", F.trunc(F.col("on_date"), "month").alias("month")).agg(
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum("credit_amount_rub")).alias("credit_amount_rub"),
        money(F.sum("debet_amount")).alias("debet_amount"),
        money(F.sum("debet_amount_rub")).alias("debet_amount_rub"),
        F.count(F.lit(1)).alias("active_days"),
    )


def top_accounts(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest rouble turnover per month (ties by account_rk)."""
    t = monthly.select("month", "account_rk",
                       money(F.col("credit_amount_rub") + F.col("debet_amount_rub")).alias("turnover_rub"))
    w = Window.partitionBy("month").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    return t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "account_rk", "turnover_rub")


def activity_profile(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account named by any posting: legs per side, first and last day, active days, known."""
    legs = postings.select(
        F.explode(F.array(
            F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(1).alias("c"), F.lit(0).alias("d"),
                     F.col("oper_date").alias("day")),
            F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(0).alias("c"), F.lit(1).alias("d"),
                     F.col("oper_date").alias("day")),
        )).alias("l")).select("l.*")
    # Per (account, day) first, so the distinct-day count never needs one task per account.
    per_day = legs.groupBy("account_rk", "day").agg(F.sum("c").alias("c"), F.sum("d").alias("d"))
    prof = per_day.groupBy("account_rk").agg(
        F.sum("c").cast("bigint").alias("credit_legs"), F.sum("d").cast("bigint").alias("debit_legs"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
    )
    known = accounts.select("account_rk").distinct().withColumn("known", F.lit(True))
    return prof.join(known, "account_rk", "left").select(
        "account_rk", "credit_legs", "debit_legs", "first_day", "last_day", "active_days",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def out_of_range(postings: DataFrame, lo: date, hi: date) -> DataFrame:
    """Usable postings dated outside [lo, hi], per day."""
    p = postings.where((F.col("oper_date") < F.lit(lo)) | (F.col("oper_date") > F.lit(hi)))
    return p.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum("debet_amount")).alias("debet_amount"),
    ).select("oper_date", F.when(F.col("oper_date") < F.lit(lo), F.lit("before")).otherwise(F.lit("after"))
             .alias("side"), "postings", "credit_amount", "debet_amount")


def amount_quantiles(postings: DataFrame, accounts: DataFrame, lo: date, hi: date,
                     qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of kept credit amounts per month (rank error about n / accuracy)."""
    p = kept_postings(postings, accounts, lo, hi).where(F.col("credit_amount").isNotNull())
    agg = p.groupBy(F.trunc(F.col("oper_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.percentile_approx("credit_amount", list(qs), accuracy).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("amount"))
    return agg.select("month", "postings", F.explode(pairs).alias("z")).select(
        "month", F.col("z.q").alias("q"), "postings", F.col("z.amount").cast(MONEY).alias("amount"))


def active_accounts_per_day(postings: DataFrame, accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Kept postings and distinct accounts touched per day.

    The distinct count is exact: one pass sums postings per day and account,
    combined map-side, and a second, small one sums those rows per day.
    """
    kept = kept_postings(postings, accounts, lo, hi)
    legs = kept.select(F.col("oper_date").alias("on_date"), F.explode(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(1).alias("n")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(0).alias("n")))).alias("leg"))
    per_account = legs.groupBy("on_date", "leg.account_rk").agg(F.sum("leg.n").alias("n"))
    return per_account.groupBy("on_date").agg(F.sum("n").alias("postings"), F.count(F.lit(1)).alias("accounts"))


def orphans(postings: DataFrame, accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Postings naming an account with no valid version that day; which leg lacks one."""
    p = postings_with_validity(postings, accounts, lo, hi).where(~F.col("credit_valid") | ~F.col("debet_valid"))
    missing = (F.when(~F.col("credit_valid") & ~F.col("debet_valid"), F.lit("both"))
               .when(~F.col("credit_valid"), F.lit("credit")).otherwise(F.lit("debit")))
    return p.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
                    missing.alias("missing"))


# --------------------------------------------------------------- dimensions

def rates_by_day(rates: DataFrame, lo: date, hi: date) -> DataFrame:
    """For each currency with a rate version and each day: the applying rate (1 by default)."""
    currencies = rates.select("currency_rk").distinct()
    grid = currencies.select("currency_rk", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("on_date"))
    chosen = daily_rates(rates, lo, hi)
    x = grid.join(chosen, ["on_date", "currency_rk"], "left")
    default = F.col("source_date").isNull() | F.col("reduced_cource").isNull()
    return x.select(
        "currency_rk", "on_date",
        F.coalesce(F.col("reduced_cource"), F.lit(1)).cast("decimal(14,8)").alias("reduced_cource"),
        "source_date", default.alias("is_default"))


def rate_gaps(rates: DataFrame, lo: date, hi: date) -> DataFrame:
    d = rates_by_day(rates, lo, hi).where("is_default")
    return d.select("currency_rk", "on_date",
                    F.when(F.col("source_date").isNull(), F.lit("no_version")).otherwise(F.lit("null_rate"))
                    .alias("reason"))


def overlapping_rates(rates: DataFrame, lo: date, hi: date) -> DataFrame:
    v = rate_versions_by_day(rates, lo, hi)
    g = v.groupBy("currency_rk", "on_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("data_actual_date").alias("chosen_date"),
        F.max_by(F.col("reduced_cource"), F.col("data_actual_date")).alias("chosen_rate"),
        F.min("reduced_cource").alias("lowest_rate"),
        F.max("reduced_cource").alias("highest_rate"),
    )
    return g.where(F.col("versions") >= 2)


def valid_accounts_on(accounts: DataFrame, day: date) -> DataFrame:
    valid = accounts.where(valid_closed(F.col("data_actual_date"), F.col("data_actual_end_date"), day))
    latest = F.max("data_actual_date").over(Window.partitionBy("account_rk"))
    return valid.withColumn("chosen", F.col("data_actual_date") == latest).select(
        "account_rk", "data_actual_date", "data_actual_end_date", "account_number", "char_type", "currency_rk",
        "currency_code", "chosen")


def accounts_touching(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    touching = accounts_in_period(accounts, lo, hi).groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("versions"), F.max("data_actual_date").alias("chosen_start"))
    days = account_days(accounts, lo, hi).groupBy("account_rk").agg(F.count(F.lit(1)).alias("_vd"))
    return touching.join(days, "account_rk", "left").select(
        "account_rk", "versions", "chosen_start", F.coalesce(F.col("_vd"), F.lit(0)).cast("bigint").alias("valid_days"))


def overlapping_accounts(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Account-days of [lo, hi] with several valid versions; only accounts whose versions overlap are expanded to days."""
    touching = versions_touching(accounts, lo, hi)
    v = touching.join(overlapping_keys(touching), "account_rk", "left_semi").select(
        F.explode(day_spine(F.col("data_actual_date"), F.col("data_actual_end_date"), lo, hi)).alias("on_date"),
        "account_rk", "data_actual_date", "char_type")
    g = v.groupBy("account_rk", "on_date").agg(
        F.count(F.lit(1)).alias("versions"), F.max("data_actual_date").alias("chosen_start"),
        (F.count_distinct("char_type") > 1).alias("sides_differ"))
    return g.where(F.col("versions") >= 2)


def openings_closings(accounts: DataFrame, lo: date, hi: date) -> DataFrame:
    """Accounts opened (active today, not yesterday) and closed (not tomorrow) per day.

    Works on validity intervals: one opens an account when none ends the day before,
    and closes it when none starts the day after.
    """
    spans = account_intervals(accounts, lo - timedelta(days=1), hi + timedelta(days=1))
    w = Window.partitionBy("account_rk").orderBy("valid_from")
    opens = F.coalesce(F.lag("valid_to").over(w) != F.date_sub("valid_from", 1), F.lit(True))
    closes = F.coalesce(F.lead("valid_from").over(w) != F.date_add("valid_to", 1), F.lit(True))
    edges = spans.select("valid_from", "valid_to", opens.alias("o"), closes.alias("c")).select(F.explode(F.array(
        F.struct(F.col("valid_from").alias("on_date"), F.col("o"), F.lit(False).alias("c")),
        F.struct(F.col("valid_to").alias("on_date"), F.lit(False).alias("o"), F.col("c")))).alias("e")).select("e.*")
    per_day = edges.groupBy("on_date").agg(F.count_if("o").alias("opened"), F.count_if("c").alias("closed"))
    days = _days_frame(accounts.sparkSession, lo, hi)
    return days.join(per_day, "on_date", "left").select(
        "on_date", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"))


def chart_on(ledger: DataFrame, day: date) -> DataFrame:
    valid = ledger.where(valid_open(F.col("start_date"), F.col("end_date"), day))
    return valid.groupBy("ledger_account").agg(
        F.max_by(F.struct("chapter", "characteristic", "ledger_account_name", "start_date"), "start_date").alias("v"),
        F.count(F.lit(1)).alias("versions"),
    ).select("ledger_account", "v.chapter", "v.characteristic", "v.ledger_account_name", "v.start_date", "versions")


def currency_code_check(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Account versions whose currency code differs from the currency dimension's code."""
    c = bounded_broadcast(currencies.select(
        F.col("currency_rk").alias("_c"), F.col("data_actual_date").alias("_cs"),
        F.col("data_actual_end_date").alias("_ce"), F.col("currency_code").alias("_code")))
    x = accounts.join(
        c, (accounts["currency_rk"] == c["_c"])
        & valid_open(c["_cs"], c["_ce"], accounts["data_actual_date"]), "left")
    ref = x.groupBy("account_rk", "data_actual_date", "currency_rk", "currency_code").agg(
        F.max_by(F.col("_code"), F.col("_cs")).alias("reference_code"))
    return ref.where(F.col("reference_code").isNull() | (F.col("currency_code") != F.col("reference_code")))


def ledger_mapping(accounts: DataFrame, ledger: DataFrame, lo: date, hi: date) -> DataFrame:
    m = account_mapping(accounts, ledger, lo, hi)
    return m.select("account_rk", "account_number", "ledger_account", "chapter", "ledger_account_name",
                    F.col("char_type").alias("characteristic"), currency_class(F.col("currency_code"))
                    .alias("currency_class"), "mapped")


def unmapped_prefixes(mapping: DataFrame) -> DataFrame:
    return mapping.where(~F.col("mapped")).groupBy("ledger_account").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("currency_class") == "rub").alias("rub_accounts"))


def ledger_turnover_by_day(accounts: DataFrame, ledger: DataFrame, turnover: DataFrame, lo: date, hi: date) -> DataFrame:
    """Daily rouble turnover per chapter, ledger account and side: the daily view of Form 101.

    Each turnover row is classified by the account version valid that day
    (ledger account = first five characters of its number, side = its type)
    and the chart version valid that day with the latest start.  Turnover of
    an account without a valid version forms a group with NULL keys.
    """
    spine = account_days(accounts, lo, hi).select(
        "on_date", "account_rk", F.substring("account_number", 1, LEDGER_WIDTH).alias("ledger_account"),
        F.col("char_type").alias("characteristic"))
    t = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    x = t.join(spine, ["on_date", "account_rk"], "left")
    chart_days = version_days_open(ledger, "start_date", "end_date", lo, hi, ["ledger_account"]).select(
        F.col("on_date").alias("_cd"), F.col("ledger_account").cast("string").alias("_lt"), "chapter", "start_date")
    chart = bounded_broadcast(latest_per_key(chart_days, ["_cd", "_lt"], "start_date").drop("start_date"))
    y = x.join(chart, (x["on_date"] == chart["_cd"]) & (x["ledger_account"] == chart["_lt"]), "left")
    return y.groupBy("on_date", "chapter", "ledger_account", "characteristic").agg(
        F.count(F.lit(1)).alias("accounts"),
        money(F.sum("debet_amount_rub")).alias("debet_amount_rub"),
        money(F.sum("credit_amount_rub")).alias("credit_amount_rub"),
    )
