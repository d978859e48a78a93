"""Jobs that run on a filled warehouse carry on from what is stored."""

from datetime import date

from pyspark.sql import functions as F

from saldo import entrypoints as E
from saldo.warehouse import jobs
from saldo.warehouse.store import Warehouse
from tests.conftest import data_dir


def _total(wh, day):
    return wh.read(jobs.BALANCE_MART).where(F.col("on_date") == F.lit(day)).agg(F.count("*"), F.sum("balance_out_rub")).first()


def test_filling_one_day_keeps_the_day_before(spark, tmp_path):
    wh, feeds = Warehouse(spark, str(tmp_path / "wh")), data_dir("sf0.001")
    E.fill_balance_range(spark, feeds, date(2018, 1, 1), date(2018, 1, 12), warehouse=wh)
    before = _total(wh, date(2018, 1, 9)), _total(wh, date(2018, 1, 10))
    E.fill_balance_day(spark, feeds, date(2018, 1, 10), warehouse=wh)
    assert before == (_total(wh, date(2018, 1, 9)), _total(wh, date(2018, 1, 10)))
