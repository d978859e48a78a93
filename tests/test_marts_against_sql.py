"""The Spark plans of the cleaning rules and daily marts against reference SQL."""

from datetime import date

import pytest

from saldo.constants import SEED_DAY
from saldo.plans import marts_sql
from saldo.plans.balances import balances_between, opening_balance
from saldo.plans.f101 import f101_period
from saldo.plans.turnover import turnover
from saldo.sources import feeds_sql
from saldo.sources.feeds import Feeds
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    d = data_dir(request.param)
    return Feeds(spark, d), duck(d)


@pytest.mark.parametrize("attr,sql", [
    ("postings", feeds_sql.CLEAN_POSTING_FEED_SQL),
    ("accounts", feeds_sql.CLEAN_ACCOUNT_FEED_SQL),
    ("balances", feeds_sql.CLEAN_BALANCE_FEED_SQL),
    ("currencies", feeds_sql.CLEAN_CURRENCY_FEED_SQL),
    ("rates", feeds_sql.CLEAN_RATE_FEED_SQL),
    ("ledger", feeds_sql.CLEAN_LEDGER_FEED_SQL),
])
def test_clean_feeds(case, attr, sql):
    feeds, con = case
    assert_same_rows(getattr(feeds, attr), con, sql)


def test_turnover_range(case):
    feeds, con = case
    t = turnover(feeds.postings, feeds.accounts, feeds.rates, date(2018, 1, 1), date(2018, 1, 31))
    assert_same_rows(t, con, marts_sql.FILL_TURNOVER_RANGE_SQL)


def test_seed(case):
    feeds, con = case
    assert_same_rows(opening_balance(feeds.balances, feeds.rates, SEED_DAY), con, marts_sql.SEED_OPENING_BALANCE_SQL)


def test_balance_range_and_f101(case):
    feeds, con = case
    lo, hi = date(2018, 1, 1), date(2018, 1, 31)
    t = turnover(feeds.postings, feeds.accounts, feeds.rates, lo, hi)
    seed = opening_balance(feeds.balances, feeds.rates, SEED_DAY)
    b = balances_between(seed, feeds.accounts, t, lo, hi)
    assert_same_rows(b, con, marts_sql.FILL_BALANCE_RANGE_SQL)
    r = f101_period(feeds.accounts, feeds.ledger, seed.unionByName(b), t, date(2018, 2, 1))
    assert_same_rows(r, con, marts_sql.FILL_F101_REPORT_SQL)
