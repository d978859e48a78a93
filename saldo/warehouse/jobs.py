"""Jobs that compute a mart slice, write it and keep the process log.

Each job computes a whole date range in one Spark plan, replaces exactly the
slices it was asked for (clearing those that come out empty), and appends
START and END rows per computed day to ``logs.process_log``; a failure adds a
FAILED row before the error propagates.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.constants import SEED_DAY
from saldo.functions.dates import days_between, report_period
from saldo.operators.broadcast import bounded_broadcast
from saldo.operators.rates import daily_rates
from saldo.plans.as_written import turnover_as_written
from saldo.plans.balances import balances_between, opening_balance, opening_balance_as_written
from saldo.plans.f101 import f101_as_written, f101_period, f101_periods
from saldo.plans.turnover import turnover
from saldo.session import checkpointed
from saldo.sources.feeds import Feeds
from saldo.warehouse.store import Warehouse

TURNOVER_MART = "dm.dm_account_turnover_f"
BALANCE_MART = "dm.dm_account_balance_f"
F101_MART = "dm.dm_f101_round_f"


@contextmanager
def logged(wh: Warehouse, process: str, days: list[date] | None, what: str):
    wh.log_process(process, "START", days, f"start of {what} for ")
    try:
        yield
    except Exception:
        wh.log_process(process, "FAILED", days, f"failure of {what} for ")
        raise
    wh.log_process(process, "END", days, f"end of {what} for ")


def _day_slices(lo: date, hi: date) -> list[dict]:
    return [{"on_date": d} for d in days_between(lo, hi)]


def _between(df: DataFrame, lo: date, hi: date, col: str = "on_date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def seed_balances(wh: Warehouse, feeds: Feeds, day: date = SEED_DAY) -> DataFrame:
    """Replace the balance mart's ``day`` slice with the supplied opening balances."""
    with logged(wh, "seed_opening_balance", [day], "the opening balance"):
        wh.replace_slices(opening_balance(feeds.balances, feeds.rates, day), BALANCE_MART, [{"on_date": day}])
    return _between(wh.read(BALANCE_MART), day, day)


def seed_balances_as_written(wh: Warehouse, feeds: Feeds, day: date = SEED_DAY,
                             table: str = BALANCE_MART) -> DataFrame:
    """Insert every supplied balance stamped ``day`` without clearing; a repeated key fails the job."""
    rows = opening_balance_as_written(feeds.balances, feeds.rates, day)
    with wh.scratch("seed") as tmp:
        rows.write.parquet(tmp)  # evaluating the plan raises on a key repeated inside the batch
        staged = wh.spark.read.parquet(tmp)
        clash = staged.join(_between(wh.read(table), day, day), ["on_date", "account_rk"], "left_semi")
        if not clash.isEmpty():
            raise ValueError(f"(on_date, account_rk) already present in {table} for {day}")
        wh.append(staged, table)
    return _between(wh.read(table), day, day)


def fill_turnover(wh: Warehouse, feeds: Feeds, lo: date, hi: date, table: str = TURNOVER_MART,
                  as_written: bool = False) -> DataFrame:
    """Compute turnover for every day of [lo, hi] and replace those days in ``table``."""
    days = days_between(lo, hi)
    plan = turnover_as_written if as_written else turnover
    with logged(wh, "fill_account_turnover_f", days, "the turnover mart"):
        wh.replace_slices(plan(feeds.postings, feeds.accounts, feeds.rates, lo, hi), table, _day_slices(lo, hi), gather=False)
    return _between(wh.read(table), lo, hi)


def fill_balances(wh: Warehouse, feeds: Feeds, lo: date, hi: date, table: str = BALANCE_MART,
                  turnover_table: str = TURNOVER_MART) -> DataFrame:
    """Balances of [lo, hi] from the stored balances of ``lo - 1`` and the stored turnover."""
    days = days_between(lo, hi)
    prev_day = lo - timedelta(days=1)
    with logged(wh, "fill_account_balance_f", days, "the balance mart"):
        seed = _between(wh.read(table), prev_day, prev_day)
        t = _between(wh.read(turnover_table), lo, hi)
        wh.replace_slices(balances_between(seed, feeds.accounts, t, lo, hi), table, _day_slices(lo, hi), gather=False)
    return _between(wh.read(table), lo, hi)


def fill_f101(wh: Warehouse, feeds: Feeds, report_day: date, table: str = F101_MART,
              as_written: bool = False) -> DataFrame:
    """Form 101 for the period of ``report_day`` from the stored marts; replaces that period."""
    lo, hi = report_period(report_day)
    plan = f101_as_written if as_written else f101_period
    with logged(wh, "fill_f101_round_f", [report_day], "Form 101"):
        balances = _between(wh.read(BALANCE_MART), lo - timedelta(days=1), hi)
        t = _between(wh.read(TURNOVER_MART), lo, hi)
        report = plan(feeds.accounts, feeds.ledger, balances, t, report_day)
        wh.replace_slices(report, table, [{"from_date": lo, "to_date": hi}])
    return wh.read(table).where((F.col("from_date") == F.lit(lo)) & (F.col("to_date") == F.lit(hi)))


def fill_f101_many(wh: Warehouse, feeds: Feeds, report_days, table: str = F101_MART) -> DataFrame:
    """Form 101 for several report dates in one plan; replaces each of their periods."""
    periods = [report_period(r) for r in report_days]
    lo, hi = min(p[0] for p in periods), max(p[1] for p in periods)
    with logged(wh, "fill_f101_round_f", list(report_days), "Form 101"):
        balances = _between(wh.read(BALANCE_MART), lo - timedelta(days=1), hi)
        t = _between(wh.read(TURNOVER_MART), lo, hi)
        report = f101_periods(feeds.accounts, feeds.ledger, balances, t, report_days)
        wh.replace_slices(report, table, [{"from_date": a, "to_date": b} for a, b in periods])
    keys = F.struct("from_date", "to_date").isin(*[F.struct(F.lit(a), F.lit(b)) for a, b in periods])
    return wh.read(table).where(keys)


def completed_days(wh: Warehouse, process: str, lo: date, hi: date) -> set[date]:
    """Days of [lo, hi] for which ``process`` logged END after its last START."""
    log = wh.read("logs.process_log").where(F.col("process_name") == F.lit(process))
    day = F.to_date(F.regexp_extract(F.col("details"), r"(\d{4}-\d{2}-\d{2})$", 1))
    last = (log.select(day.alias("d"), "status", "log_date")
            .groupBy("d").agg(F.max_by("status", F.struct("log_date", (F.col("status") == "END").alias("e")))
                              .alias("s")))
    done = last.where((F.col("s") == "END") & F.col("d").between(F.lit(lo), F.lit(hi)))
    return {r[0] for r in done.select("d").collect()}


def resume_balances(wh: Warehouse, feeds: Feeds, lo: date, hi: date) -> DataFrame:
    """Continue a stopped balance backfill: keep the completed days lo..k-1, recompute k..hi.

    A day counts as stored only when its END row was logged, so a partly
    written day is recomputed; slices are replaced, so a repeated day keeps
    one copy.
    """
    done = completed_days(wh, "fill_account_balance_f", lo, hi)
    k = lo
    while k <= hi and k in done:
        k += timedelta(days=1)
    if k <= hi:
        fill_balances(wh, feeds, k, hi)
    return _between(wh.read(BALANCE_MART), lo, hi)


def restate(wh: Warehouse, feeds: Feeds, from_day: date, hi: date) -> DataFrame:
    """Recompute turnover and balances from ``from_day`` to ``hi`` after late postings."""
    fill_turnover(wh, feeds, from_day, hi)
    return fill_balances(wh, feeds, from_day, hi)


def _of(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return df.join(bounded_broadcast(keys), keys.columns, how)


def restate_accounts(wh: Warehouse, feeds: Feeds, postings: DataFrame, touched: DataFrame, hi: date) -> DataFrame:
    """Bring the marts up to ``hi`` in line with ``postings`` where these changed.

    ``touched`` names the (on_date, account_rk) whose postings came, went or changed.  Turnover is
    computed for them alone and balances for their accounts alone, from the first such day on; of the
    balance days, only those with a changed row are written.  Returns the changed balances:
    (on_date, account_rk, old_balance, new_balance, old_balance_rub, new_balance_rub).
    """
    touched = checkpointed(touched.select("on_date", "account_rk").distinct())
    days = sorted(r[0] for r in touched.select("on_date").distinct().collect())
    lo = days[0] if days else hi
    some = postings.where(F.col("oper_date").isin(*days))
    legs = {side: touched.select(F.col("on_date").alias("oper_date"), F.col("account_rk").alias(f"{side}_account_rk")) for side in ("credit", "debet")}
    some = _of(some, legs["credit"]).unionByName(_of(_of(some, legs["credit"], "left_anti"), legs["debet"]))
    with logged(wh, "fill_account_turnover_f", days, "the turnover mart"):
        stored = wh.read(TURNOVER_MART).where(F.col("on_date").isin(*days))
        new = _of(turnover(some, feeds.accounts, feeds.rates, lo, days[-1] if days else hi), touched)
        wh.replace_slices(_of(stored, touched, "left_anti").unionByName(new), TURNOVER_MART, [{"on_date": d} for d in days])
    accounts = checkpointed(touched.select("account_rk").distinct())
    with logged(wh, "fill_account_balance_f", days_between(lo, hi) if days else [], "the balance mart"):
        stored = _between(wh.read(BALANCE_MART), lo - timedelta(days=1), hi)
        new = balances_between(_of(stored, accounts), _of(feeds.accounts, accounts), _of(_between(wh.read(TURNOVER_MART), lo, hi), accounts), lo, hi)
        old = stored.toDF("on_date", "account_rk", "old_balance", "old_balance_rub")
        both = new.toDF("on_date", "account_rk", "new_balance", "new_balance_rub").join(old, ["on_date", "account_rk"])
        same = F.col("old_balance").eqNullSafe(F.col("new_balance")) & F.col("old_balance_rub").eqNullSafe(F.col("new_balance_rub"))
        changed = checkpointed(both.where(~same))
        keys = changed.select("on_date", "account_rk")
        rows = changed.select(*keys.columns, F.col("new_balance").alias("balance_out"), F.col("new_balance_rub").alias("balance_out_rub"))
        slices = [r.asDict() for r in changed.select("on_date").distinct().collect()]
        wh.replace_slices(_of(stored, keys, "left_anti").unionByName(rows), BALANCE_MART, slices)
    return changed.select(*keys.columns, "old_balance", "new_balance", "old_balance_rub", "new_balance_rub")


def reverse_repeats(wh: Warehouse, feeds: Feeds, lo: date, hi: date) -> DataFrame:
    """Take postings of [lo, hi] that were sent more than once out of the marts, keeping one of each.

    Repeats agree in all columns, a null with a null.  Returns the changed balances as :func:`restate_accounts` does.
    """
    postings = _between(feeds.postings, lo, hi, "oper_date")
    repeated = postings.groupBy(*postings.columns).count().where("count > 1")
    accounts = F.explode(F.array("credit_account_rk", "debet_account_rk"))
    touched = repeated.select(F.col("oper_date").alias("on_date"), accounts.alias("account_rk"))
    return restate_accounts(wh, feeds, postings.distinct(), touched, hi)


def restate_rates(wh: Warehouse, feeds: Feeds, old_rates: DataFrame, lo: date, hi: date) -> DataFrame:
    """Restate the marts of [lo, hi] and the opening balance of ``lo - 1`` after a correction of rates.

    Work starts at the first day on which a rate differs from ``old_rates``.  Returns the
    balances that changed: (on_date, account_rk, old_balance_rub, new_balance_rub, difference).
    """
    seed_day = lo - timedelta(days=1)
    old, new = (daily_rates(r, seed_day, hi).select("on_date", "currency_rk", F.coalesce("reduced_cource", F.lit(1)).alias(c))
                for r, c in ((old_rates, "old"), (feeds.rates, "new")))
    changed = old.join(new, ["on_date", "currency_rk"], "full").where(F.coalesce("old", F.lit(1)) != F.coalesce("new", F.lit(1)))
    first = changed.agg(F.min("on_date")).first()[0]
    before = checkpointed(_between(wh.read(BALANCE_MART), first or hi, hi))
    if first == seed_day:
        seed_balances(wh, feeds, seed_day)
    if first:
        restate(wh, feeds, max(first, lo), hi)
    after = _between(wh.read(BALANCE_MART), first or hi, hi)
    both = before.select("on_date", "account_rk", F.col("balance_out_rub").alias("old_balance_rub")).join(
        after.select("on_date", "account_rk", F.col("balance_out_rub").alias("new_balance_rub")), ["on_date", "account_rk"])
    return both.withColumn("difference", (F.col("new_balance_rub") - F.col("old_balance_rub")).cast("decimal(23,8)")).where("difference != 0")
