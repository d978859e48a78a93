"""Runnable jobs and reports, each a function of (spark, feed_dir).

``feed_dir`` holds the raw feeds as Parquet tables (posting_feed,
account_feed, balance_feed, currency_feed, rate_feed, ledger_feed,
f101_csv_rows).  Jobs that write marts or logs create a fresh warehouse in
the cluster-shared folder named by ``spark.checkpoint.dir`` unless one is
passed.  Dates default to the first quarter of 2018, the period the ledger
is kept for; every job also takes them as parameters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import SparkSession

from saldo.constants import JANUARY, QUARTER, QUARTER_REPORT_DAYS, REPORT_DAY, SEED_DAY
from saldo.functions.dates import report_period
from saldo.functions.money import is_rouble
from saldo.operators.broadcast import BROADCAST_RANGE_LIMIT
from saldo.operators.versions import account_timeline
from saldo.plans import analytics as A
from saldo.plans import reconciliation as C
from saldo.plans.as_written import turnover_as_written as turnover_as_written_plan
from saldo.plans.balances import balance_spans, balances_between, opening_balance
from saldo.plans.diffs import measure_diff
from saldo.plans.f101 import MEASURES, REPORT_COLUMNS, REPORT_KEYS, f101_as_written as f101_as_written_plan
from saldo.plans.f101 import f101_period, side_totals
from saldo.plans.turnover import TURNOVER_COLUMNS, turnover
from saldo.session import apply_ledger_conf, checkpointed
from saldo.sources import feeds as feed_rules
from saldo.sources.feeds import Feeds
from saldo.sources.specs import SPECS
from saldo.warehouse import jobs
from saldo.warehouse.loads import StoredFeeds, load_rows, load_usable_rows
from saldo.warehouse.report_files import export_report, import_report_files, import_report_rows
from saldo.warehouse.store import Warehouse

TURNOVER_AW = "dm.dm_account_turnover_f_as_written"
BALANCE_AW = "dm.dm_account_balance_f_as_written"
F101_AW = "dm.dm_f101_round_f_as_written"


def _setup(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None):
    apply_ledger_conf(spark)
    return Feeds(spark, feed_dir), warehouse or Warehouse.in_shared_dir(spark)


def _feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    apply_ledger_conf(spark)
    return Feeds(spark, feed_dir)


# --------------------------------------------------------------- clean feeds

def clean_posting_feed(spark, feed_dir):
    """Usable postings with parsed business dates; repeated rows stay."""
    return _feeds(spark, feed_dir).postings


def clean_account_feed(spark, feed_dir):
    """Usable account versions, the last sent per (data_actual_date, account_rk)."""
    return _feeds(spark, feed_dir).accounts


def clean_balance_feed(spark, feed_dir):
    """Usable supplied balances with parsed dates, the last sent per (on_date, account_rk)."""
    return _feeds(spark, feed_dir).balances


def clean_currency_feed(spark, feed_dir):
    """Currency versions with codes clipped to three characters, the last sent per key."""
    return _feeds(spark, feed_dir).currencies


def clean_rate_feed(spark, feed_dir):
    """Usable exchange-rate versions, the last sent per (data_actual_date, currency_rk)."""
    return _feeds(spark, feed_dir).rates


def clean_ledger_feed(spark, feed_dir):
    """Usable chart-of-accounts versions, the last sent per (ledger_account, start_date)."""
    return _feeds(spark, feed_dir).ledger


def quarantine_posting_feed(spark, feed_dir, warehouse=None):
    """Refused posting rows with the first check each fails, written to a quarantine table."""
    f, wh = _setup(spark, feed_dir, warehouse)
    wh.overwrite(feed_rules.posting_rejections(f.raw("posting_feed")), "ds.ft_posting_f_quarantine")
    return wh.read("ds.ft_posting_f_quarantine")


def feed_quarantine(spark, feed_dir, warehouse=None):
    """Every refused row of the keyed feeds, once per failed check, written to a quarantine table."""
    f, wh = _setup(spark, feed_dir, warehouse)
    wh.overwrite(feed_rules.keyed_feed_rejections(f), "ds.feed_quarantine")
    return wh.read("ds.feed_quarantine")


def feed_quality_report(spark, feed_dir):
    """Counts of rows breaking each feed's rules, by feed, column and problem."""
    return feed_rules.feed_quality(_feeds(spark, feed_dir))


def duplicate_feed_keys(spark, feed_dir):
    """Key values sent more than once in the keyed feeds, with the winning line."""
    return feed_rules.duplicate_keys(_feeds(spark, feed_dir))


def inverted_validity_intervals(spark, feed_dir):
    """Versions whose validity ends before it starts."""
    return feed_rules.inverted_versions(_feeds(spark, feed_dir))


# --------------------------------------------------------------------- marts

def seed_opening_balance(spark, feed_dir, day: date = SEED_DAY, warehouse=None):
    """Seed the balance mart with the supplied balances of ``day`` in roubles."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.seed_balances(wh, f, day)


def seed_opening_balance_as_written(spark, feed_dir, day: date = SEED_DAY, warehouse=None):
    """The source's literal seed: every supplied balance stamped ``day``; a repeated key fails."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.seed_balances_as_written(wh, f, day)


def fill_turnover_day(spark, feed_dir, day: date = date(2018, 1, 9), warehouse=None):
    """One day's turnover per account, replacing that day in the turnover mart."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.fill_turnover(wh, f, day, day)


def fill_turnover_range(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1], warehouse=None):
    """Turnover for every day of [lo, hi] in one plan."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.fill_turnover(wh, f, lo, hi)


def _balances_from_seed(wh, f, lo, hi):
    """Balances of [lo, hi] from the stored day before ``lo``; without one, from the opening seed on."""
    before, start = date.fromordinal(lo.toordinal() - 1), lo
    if before <= SEED_DAY:
        jobs.seed_balances(wh, f, before)
    elif wh.read(jobs.BALANCE_MART).where(F.col("on_date") == F.lit(before)).isEmpty():
        jobs.seed_balances(wh, f, SEED_DAY)
        start = date.fromordinal(SEED_DAY.toordinal() + 1)
    jobs.fill_turnover(wh, f, start, hi)
    return jobs.fill_balances(wh, f, start, hi).where(F.col("on_date").between(F.lit(lo), F.lit(hi)))


def fill_balance_day(spark, feed_dir, day: date = JANUARY[0], warehouse=None):
    """One day's closing balances from the previous day's balances and the day's turnover."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return _balances_from_seed(wh, f, day, day)


def fill_balance_range(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1], warehouse=None):
    """Daily balances of [lo, hi] carried forward from the opening seed."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return _balances_from_seed(wh, f, lo, hi)


def fill_f101_report(spark, feed_dir, report_day: date = REPORT_DAY, warehouse=None):
    """Form 101 for the month before ``report_day``, built on freshly filled marts."""
    f, wh = _setup(spark, feed_dir, warehouse)
    lo, hi = report_period(report_day)
    _balances_from_seed(wh, f, lo, hi)
    return jobs.fill_f101(wh, f, report_day)


def fill_f101_range(spark, feed_dir, report_days=QUARTER_REPORT_DAYS, warehouse=None):
    """Form 101 for several report dates on marts filled once for the whole span."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return close_periods(wh, f, report_days)


def close_periods(wh, f, report_days):
    """Marts from the opening balance to the last period of ``report_days``, and their reports."""
    periods = [report_period(r) for r in report_days]
    lo, hi = min(p[0] for p in periods), max(p[1] for p in periods)
    _balances_from_seed(wh, f, lo, hi)
    return jobs.fill_f101_many(wh, f, report_days)


def load_and_close_quarter(spark, feed_dir, report_days=QUARTER_REPORT_DAYS, warehouse=None):
    """Load the usable rows of all feeds, set the others aside, and fill marts and reports from the loaded tables."""
    f, wh = _setup(spark, feed_dir, warehouse)
    load_usable_rows(wh, f)
    return close_periods(wh, StoredFeeds(wh), report_days)


def apply_delivery(wh: Warehouse, rows: dict, report_days=QUARTER_REPORT_DAYS):
    """Load a further delivery of clean rows by feed name, and restate the marts and reports that rest on the loaded tables.

    Returns the report figures that changed: (from_date, line, measure, old_value, new_value).
    """
    wanted = F.col("to_date").isin(*[report_period(r)[1] for r in report_days])
    before = checkpointed(wh.read(jobs.F101_MART).where(wanted))
    for name, batch in rows.items():
        load_rows(wh, batch, SPECS[name])
    after = close_periods(wh, StoredFeeds(wh), report_days)
    return measure_diff(before, after, ["from_date", *REPORT_KEYS], MEASURES, ("old_value", "new_value"))


def month_close(spark, feed_dir, report_day: date = date(2018, 3, 1), warehouse=None):
    """Close the month before ``report_day``: seed, turnover, balances, Form 101 and its CSV export."""
    f, wh = _setup(spark, feed_dir, warehouse)
    lo, hi = report_period(report_day)
    _balances_from_seed(wh, f, JANUARY[0], hi)
    report = jobs.fill_f101(wh, f, report_day)
    export_report(wh, wh.read(jobs.F101_MART), f"{wh.root}/export/dm_f101_round_f")
    return report


def restate_from_day(spark, feed_dir, from_day: date = date(2018, 1, 15), hi: date = JANUARY[1], warehouse=None):
    """Recompute turnover and balances from ``from_day`` to ``hi`` on the current postings."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.restate(wh, f, from_day, hi)


def reverse_repeated_postings(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1], warehouse=None):
    """Take postings sent twice by mistake out of the marts of [lo, hi]; returns every balance that this changes.

    Without a warehouse, the marts are first filled with all postings.
    """
    f, wh = _setup(spark, feed_dir, warehouse)
    if warehouse is None:
        _balances_from_seed(wh, f, lo, hi)
    return jobs.reverse_repeats(wh, f, lo, hi)


def resume_balance_backfill(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1], warehouse=None):
    """Continue a stopped balance backfill from its first day not completely stored."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.resume_balances(wh, f, lo, hi)


# ---------------------------------------------------------------- as written

def turnover_as_written(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1], warehouse=None):
    """The source's literal turnover arithmetic, into the as-written turnover table."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return jobs.fill_turnover(wh, f, lo, hi, table=TURNOVER_AW, as_written=True)


def balance_as_written(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1], warehouse=None):
    """Balances following from the literal seed and literal turnover."""
    f, wh = _setup(spark, feed_dir, warehouse)
    # The seed checks itself before it writes; a turnover that cannot be computed must stop it too.
    turnover_as_written_plan(f.postings, f.accounts, f.rates, lo, hi).write.format("noop").mode("overwrite").save()
    jobs.seed_balances_as_written(wh, f, date.fromordinal(lo.toordinal() - 1), table=BALANCE_AW)
    jobs.fill_turnover(wh, f, lo, hi, table=TURNOVER_AW, as_written=True)
    return jobs.fill_balances(wh, f, lo, hi, table=BALANCE_AW, turnover_table=TURNOVER_AW)


def f101_as_written(spark, feed_dir, report_day: date = REPORT_DAY, warehouse=None):
    """Form 101 with the literal join multiplicities, on the standard daily marts."""
    f, wh = _setup(spark, feed_dir, warehouse)
    lo, hi = report_period(report_day)
    _balances_from_seed(wh, f, lo, hi)
    return jobs.fill_f101(wh, f, report_day, table=F101_AW, as_written=True)


def _turnover_and_seed(f: Feeds, lo: date, hi: date):
    return turnover(f.postings, f.accounts, f.rates, lo, hi), opening_balance(f.balances, f.rates, date.fromordinal(lo.toordinal() - 1))


def _standard_marts(f: Feeds, lo: date, hi: date):
    t, seed = _turnover_and_seed(f, lo, hi)
    return t, seed, balances_between(seed, f.accounts, t, lo, hi)


def _standard_spans(f: Feeds, lo: date, hi: date):
    """As :func:`_standard_marts`, with a row per span in which a balance stays the same instead of one per day."""
    t, seed = _turnover_and_seed(f, lo, hi)
    return t, seed, balance_spans(seed, f.accounts, t, lo, hi)


def _spans_of(f: Feeds, accounts, lo: date, hi: date):
    """Opening balances and balance spans of the given accounts (account_rk), for reports that look at few.

    If they are too many to be sent to all postings, those of every account.
    """
    few = checkpointed(accounts.select("account_rk").distinct())
    if few.count() > BROADCAST_RANGE_LIMIT:
        return _standard_spans(f, lo, hi)[1:]
    few = F.broadcast(few)
    t = turnover(f.postings, f.accounts, f.rates, lo, hi, few)
    seed = opening_balance(f.balances, f.rates, date.fromordinal(lo.toordinal() - 1)).join(few, "account_rk", "left_semi")
    return seed, balance_spans(seed, f.accounts.join(few, "account_rk", "left_semi"), t, lo, hi)


def turnover_reading_diff(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    """Account-days and measures where the standard and literal turnover disagree."""
    f = _feeds(spark, feed_dir)
    std = turnover(f.postings, f.accounts, f.rates, lo, hi)
    aw = turnover_as_written_plan(f.postings, f.accounts, f.rates, lo, hi)
    return measure_diff(std, aw, ["on_date", "account_rk"], TURNOVER_COLUMNS[2:])


def f101_reading_diff(spark, feed_dir, report_day: date = REPORT_DAY):
    """Report groups and measures where the standard and literal Form 101 disagree."""
    f = _feeds(spark, feed_dir)
    lo, hi = report_period(report_day)
    t, seed, b = _standard_marts(f, lo, hi)
    bal = seed.unionByName(b)
    std = f101_period(f.accounts, f.ledger, bal, t, report_day)
    aw = f101_as_written_plan(f.accounts, f.ledger, bal, t, report_day)
    return measure_diff(std, aw, REPORT_KEYS, MEASURES)


# ------------------------------------------------------------------ CSV files

def export_f101_csv(spark, feed_dir, report_day: date = REPORT_DAY, warehouse=None):
    """Build Form 101 and export the whole report table as CSV; returns the audit row."""
    f, wh = _setup(spark, feed_dir, warehouse)
    fill_f101_report(spark, feed_dir, report_day, warehouse=wh)
    return export_report(wh, wh.read(jobs.F101_MART), f"{wh.root}/export/dm_f101_round_f")


def import_f101_csv(spark, feed_dir, warehouse=None):
    """Import the report CSV lines of ``f101_csv_rows``, each file all or nothing."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return import_report_rows(wh, f.raw("f101_csv_rows"))


def f101_csv_round_trip(spark, feed_dir, report_day: date = REPORT_DAY, warehouse=None):
    """Export Form 101 and import the file into a separate table; returns the imported rows."""
    f, wh = _setup(spark, feed_dir, warehouse)
    fill_f101_report(spark, feed_dir, report_day, warehouse=wh)
    path = f"{wh.root}/export/dm_f101_round_f"
    export_report(wh, wh.read(jobs.F101_MART), path)
    imported = import_report_files(wh, path, target="dm.dm_f101_round_f_import")
    return imported.select(*REPORT_COLUMNS)


def f101_side_totals(spark, feed_dir, report_days=QUARTER_REPORT_DAYS, warehouse=None):
    """Per period, chapter and side: totals of the Form 101 rows."""
    return side_totals(fill_f101_range(spark, feed_dir, report_days, warehouse))


# ------------------------------------------------------------------ reports

def balance_as_of_date(spark, feed_dir, day: date = date(2018, 2, 20)):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, QUARTER[0], max(day, QUARTER[0]))
    return A.balance_as_of(seed, b, day)


def balance_roll_forward_check(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, lo, hi)
    return A.roll_forward_check(seed, f.accounts, t, b, lo, hi)


def balance_sheet_equation(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, lo, hi)
    return A.balance_sheet(f.accounts, b, lo, hi)


def daily_debit_credit_totals(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    return A.daily_totals(f.postings, f.accounts, turnover(f.postings, f.accounts, f.rates, lo, hi), lo, hi)


def monthly_account_turnover(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    f = _feeds(spark, feed_dir)
    return A.monthly_turnover(turnover(f.postings, f.accounts, f.rates, lo, hi))


def top_accounts_by_turnover(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1], k: int = 10):
    return A.top_accounts(monthly_account_turnover(spark, feed_dir, lo, hi), k)


def account_activity_profile(spark, feed_dir):
    f = _feeds(spark, feed_dir)
    return A.activity_profile(f.postings, f.accounts)


def dormant_accounts(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, lo, hi)
    return A.dormant(f.accounts, t, b, lo, hi)


def currency_position_daily(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, lo, hi)
    return A.currency_positions(f.accounts, b, lo, hi)


def wrong_sign_balances(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, lo, hi)
    return A.negative_balances(f.accounts, b, lo, hi)


def account_daily_statement(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    t, seed, b = _standard_marts(f, lo, hi)
    return A.daily_statement(seed, t, b, lo, hi)


def balance_currency_mismatch(spark, feed_dir, day: date = SEED_DAY):
    f = _feeds(spark, feed_dir)
    return A.opening_currency_mismatch(f.balances, f.accounts, day)


def account_currency_consistency(spark, feed_dir):
    f = _feeds(spark, feed_dir)
    return A.currency_code_check(f.accounts, f.currencies)


def account_openings_closings(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    return A.openings_closings(_feeds(spark, feed_dir).accounts, lo, hi)


def ledger_chart_on_day(spark, feed_dir, day: date = date(2018, 2, 15)):
    return A.chart_on(_feeds(spark, feed_dir).ledger, day)


def out_of_range_postings(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    return A.out_of_range(_feeds(spark, feed_dir).postings, lo, hi)


def approx_posting_amount_quantiles(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    f = _feeds(spark, feed_dir)
    return A.amount_quantiles(f.postings, f.accounts, lo, hi)


def approx_daily_active_accounts(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    f = _feeds(spark, feed_dir)
    return A.active_accounts_per_day(f.postings, f.accounts, lo, hi)


def orphan_postings(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    f = _feeds(spark, feed_dir)
    return A.orphans(f.postings, f.accounts, lo, hi)


def daily_rate_asof(spark, feed_dir, lo: date = SEED_DAY, hi: date = QUARTER[1]):
    return A.rates_by_day(_feeds(spark, feed_dir).rates, lo, hi)


def rate_gap_days(spark, feed_dir, lo: date = SEED_DAY, hi: date = QUARTER[1]):
    return A.rate_gaps(_feeds(spark, feed_dir).rates, lo, hi)


def overlapping_rate_versions(spark, feed_dir, lo: date = SEED_DAY, hi: date = QUARTER[1]):
    return A.overlapping_rates(_feeds(spark, feed_dir).rates, lo, hi)


def accounts_valid_on_day(spark, feed_dir, day: date = date(2018, 2, 15)):
    return A.valid_accounts_on(_feeds(spark, feed_dir).accounts, day)


def accounts_overlapping_period(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    return A.accounts_touching(_feeds(spark, feed_dir).accounts, lo, hi)


def overlapping_account_versions(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    return A.overlapping_accounts(_feeds(spark, feed_dir).accounts, lo, hi)


def account_ledger_mapping(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    return A.ledger_mapping(f.accounts, f.ledger, lo, hi).drop("mapped")


def unmapped_ledger_accounts(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    f = _feeds(spark, feed_dir)
    return A.unmapped_prefixes(A.ledger_mapping(f.accounts, f.ledger, lo, hi))


def ledger_daily_turnover(spark, feed_dir, lo: date = JANUARY[0], hi: date = JANUARY[1]):
    """Daily rouble turnover per chapter, ledger account and side."""
    f = _feeds(spark, feed_dir)
    return A.ledger_turnover_by_day(f.accounts, f.ledger, turnover(f.postings, f.accounts, f.rates, lo, hi), lo, hi)


# ------------------------------------------------------------ reconciliation

def account_reactivations(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    """Accounts closed and reopened later, with the gap and the balances around it."""
    f = _feeds(spark, feed_dir)
    return C.reactivations(f.accounts, *_spans_of(f, C.closures(f.accounts), lo, hi))


def f101_continuity_check(spark, feed_dir, report_days=QUARTER_REPORT_DAYS, warehouse=None):
    """Form 101 lines that do not open with the closing balance of the month before."""
    return C.report_continuity(fill_f101_range(spark, feed_dir, report_days, warehouse))


def ledger_correspondence(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    """Monthly rouble sums between debited and credited ledger accounts."""
    f = _feeds(spark, feed_dir)
    return C.correspondence(f.postings, f.accounts, f.rates, lo, hi)


def supplied_balance_check(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    """Supplied balances of [lo, hi] against those computed from postings."""
    f = _feeds(spark, feed_dir)
    supplied = f.balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    return C.supplied_against_computed(f.balances, _spans_of(f, supplied, lo, hi)[1], lo, hi)


def revalue_foreign_balances(spark, feed_dir, report_days=QUARTER_REPORT_DAYS):
    """Month-end balances in foreign currency at that day's rate."""
    f = _feeds(spark, feed_dir)
    ends = [report_period(r)[1] for r in report_days]
    foreign = f.accounts.where(~is_rouble(F.col("currency_code")))
    return C.revaluation(f.accounts, _spans_of(f, foreign, QUARTER[0], max(ends))[1], f.rates, ends)


def account_version_timeline(spark, feed_dir):
    """One timeline per account in which each day has at most one version."""
    return account_timeline(_feeds(spark, feed_dir).accounts).drop("data_actual_end_date")


def average_daily_balances(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    """Average, lowest and highest daily balance per account and month."""
    f = _feeds(spark, feed_dir)
    return C.average_balances(_standard_spans(f, lo, hi)[2])


def balance_gap_causes(spark, feed_dir, lo: date = QUARTER[0], hi: date = QUARTER[1]):
    """Why assets and liabilities drifted apart, day by day."""
    f = _feeds(spark, feed_dir)
    t, seed, spans = _standard_spans(f, lo, hi)
    return C.gap_causes(f.accounts, seed, spans, t, lo, hi)


def reconcile_f101_files(spark, feed_dir, report_days=QUARTER_REPORT_DAYS, warehouse=None):
    """Figures of the report files awaiting import that differ from the reports of the ledger."""
    f, wh = _setup(spark, feed_dir, warehouse)
    return C.sent_reports(import_report_rows(wh, f.raw("f101_csv_rows")), fill_f101_range(spark, feed_dir, report_days, wh))
