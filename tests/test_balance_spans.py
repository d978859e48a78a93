"""Balances are carried over spans, and days are made only after the last shuffle."""

from datetime import date
from decimal import Decimal

from saldo.constants import ASSET, LIABILITY
from saldo.plans.balances import balances_between
from saldo.warehouse.tables import BALANCE, TURNOVER, _ddl

LO, HI = date(2018, 1, 1), date(2018, 1, 9)


def test_days_are_made_after_the_last_shuffle(spark):
    day = lambda n: date(2018, 1, n)
    # Account 1 changes sides on the 4th, has no version on the 7th and no known side on the 9th.
    versions = [(1, date(2017, 1, 1), day(3), ASSET), (1, day(4), day(6), LIABILITY), (1, day(8), day(8), ASSET), (1, day(9), day(9), "?")]
    accounts = spark.createDataFrame(versions, "account_rk long, data_actual_date date, data_actual_end_date date, char_type string")
    seed = spark.createDataFrame([(date(2017, 12, 31), 1, Decimal(10), Decimal(20))], _ddl(BALANCE))
    moved = [(day(n), 1, Decimal(c), Decimal(c), Decimal(d), Decimal(d)) for n, c, d in ((2, 0, 5), (4, 3, 0), (7, 9, 9), (8, 0, 1), (9, 0, 1))]
    out = balances_between(seed, accounts, spark.createDataFrame(moved, _ddl(TURNOVER)), LO, HI)
    assert [(r[0].day, r[2] and int(r[2]), r[3] and int(r[3])) for r in out.orderBy("on_date").collect()] == [
        (1, 10, 20), (2, 15, 25), (3, 15, 25), (4, 18, 28), (5, 18, 28), (6, 18, 28), (8, 1, 1), (9, None, None)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")
