"""Marts restated for single accounts equal marts computed from scratch."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import functions as F

from saldo import entrypoints as E
from saldo.sources.feeds import Feeds
from saldo.warehouse import jobs
from saldo.warehouse.store import Warehouse
from tests.conftest import data_dir, rows_of

LO, HI = date(2018, 1, 1), date(2018, 2, 28)


class _Feeds(Feeds):
    """The feeds with other postings."""

    def __init__(self, feeds, postings):
        super().__init__(feeds.spark, feeds.feed_dir)
        self.postings = postings


def _filled(spark, root, feeds):
    wh = Warehouse(spark, str(root))
    jobs.seed_balances(wh, feeds)
    jobs.fill_turnover(wh, feeds, LO, HI)
    jobs.fill_balances(wh, feeds, LO, HI)
    return wh


def _marts(wh):
    return rows_of(wh.read(jobs.TURNOVER_MART)), rows_of(wh.read(jobs.BALANCE_MART))


def test_repeats_are_reversed(spark, tmp_path):
    feeds = Feeds(spark, data_dir("sf0.001"))
    wh = _filled(spark, tmp_path / "a", feeds)
    before = {r[:2]: r[2:] for r in _marts(wh)[1]}
    changed = rows_of(E.reverse_repeated_postings(spark, feeds.feed_dir, LO, HI, warehouse=wh))
    want = _marts(_filled(spark, tmp_path / "b", _Feeds(feeds, feeds.postings.distinct())))
    assert _marts(wh) == want
    assert changed == sorted((*r[:2], before[r[:2]][0], r[2], before[r[:2]][1], r[3]) for r in want[1] if before[r[:2]] != r[2:])
    assert changed
    # A second run finds nothing to change on these marts.
    assert jobs.restate_accounts(wh, feeds, feeds.postings, spark.createDataFrame([], "on_date date, account_rk long"), HI).count() == 0
    assert _marts(wh) == want


def test_late_posting_changes_its_accounts_alone(spark, tmp_path):
    feeds = Feeds(spark, data_dir("sf0.001"))
    row = feeds.postings.where("oper_date = '2018-02-05' and credit_account_rk > 1010 and credit_amount > 0").orderBy(*feeds.postings.columns).first()
    is_late = reduce(operator.and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in row.asDict().items()])
    late, early = feeds.postings.where(is_late), _Feeds(feeds, feeds.postings.where(~is_late))
    wh = _filled(spark, tmp_path / "a", early)
    touched = late.select(F.col("oper_date").alias("on_date"), F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))
    files = set(spark.read.parquet(wh.path(jobs.BALANCE_MART)).inputFiles())
    changed = jobs.restate_accounts(wh, feeds, feeds.postings, touched, HI)
    accounts = {r[0] for r in touched.select("account_rk").collect()}
    assert {r["account_rk"] for r in changed.collect()} <= accounts and changed.count()
    assert _marts(wh) == _marts(_filled(spark, tmp_path / "b", feeds))
    # Earlier days were not written.
    kept = files & set(spark.read.parquet(wh.path(jobs.BALANCE_MART)).inputFiles())
    assert all(any(day in f for f in kept) for day in ("2018-01-31", "2018-02-04"))
