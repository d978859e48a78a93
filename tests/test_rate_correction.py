"""Marts restated after a correction of rates equal marts computed at the corrected rates."""

from datetime import date

from pyspark.sql import functions as F

from saldo.sources.feeds import Feeds
from saldo.warehouse import jobs
from saldo.warehouse.store import Warehouse
from tests.conftest import data_dir, rows_of

LO, HI = date(2018, 1, 1), date(2018, 1, 12)
CHANGED = date(2018, 1, 9)


def _filled(spark, feeds, root):
    wh = Warehouse(spark, root)
    jobs.seed_balances(wh, feeds, date(2017, 12, 31))
    jobs.fill_turnover(wh, feeds, LO, HI)
    jobs.fill_balances(wh, feeds, LO, HI)
    return wh


def test_restated_marts_equal_fresh_ones(spark, tmp_path):
    feeds, early = Feeds(spark, data_dir("sf0.001")), Feeds(spark, data_dir("sf0.001"))
    # Made up for the test: one day's rates were sent a tenth too low at first.
    wrong = F.when(F.col("data_actual_date") == F.lit(CHANGED), F.col("reduced_cource") * F.lit(0.9)).otherwise(F.col("reduced_cource"))
    early.__dict__["rates"] = feeds.rates.withColumn("reduced_cource", wrong.cast("decimal(14,8)"))
    wh = _filled(spark, early, str(tmp_path / "early"))
    changed = jobs.restate_rates(wh, feeds, early.rates, LO, HI).collect()
    fresh = _filled(spark, feeds, str(tmp_path / "fresh"))
    assert changed and min(r["on_date"] for r in changed) >= CHANGED
    assert all(r["difference"] == r["new_balance_rub"] - r["old_balance_rub"] != 0 for r in changed)
    for table in (jobs.TURNOVER_MART, jobs.BALANCE_MART):
        assert rows_of(wh.read(table)) == rows_of(fresh.read(table))
