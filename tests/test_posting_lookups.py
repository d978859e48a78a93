"""Postings are shuffled for a lookup only where an account may lack a version."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

from saldo.plans.turnover import kept_postings, turnover_sums


def _day(n: int) -> date:
    return date(2018, 1, n)


def test_postings_outside_the_days_without_a_version_are_not_joined_to_them(spark):
    # Account 1 has no version from the 4th to the 6th, account 2 always has one, account 3 never.
    accounts = spark.createDataFrame([(1, _day(1), _day(3), 7), (1, _day(7), _day(9), 7), (2, _day(1), _day(31), 7)],
                                     "account_rk long, data_actual_date date, data_actual_end_date date, currency_rk long")
    pairs = [(2, 1, 2), (4, 1, 2), (5, 1, 3), (5, 3, 1), (6, 3, 2), (8, 1, 3)]
    postings = spark.createDataFrame([(_day(d), c, b, Decimal(1), Decimal(1)) for d, c, b in pairs],
                                     "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    kept = kept_postings(postings, accounts, _day(1), _day(31))
    assert sorted((r[0].day, r[1], r[2]) for r in kept.collect()) == [(2, 1, 2), (4, 1, 2), (6, 3, 2), (8, 1, 3)]
    sums = turnover_sums(postings, accounts, _day(1), _day(31))
    assert sorted((r.on_date.day, r.account_rk, r.currency_rk) for r in sums.collect()) == [
        (2, 1, 7), (2, 2, 7), (4, 1, None), (4, 2, 7), (6, 2, 7), (6, 3, None), (8, 1, 7), (8, 3, None)]
    for plan in (kept, sums):
        assert "min(on_date" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_each_account_day_meets_the_latest_of_its_overlapping_versions_without_being_grouped_again(spark):
    accounts = spark.createDataFrame([(1, _day(1), _day(9), 7), (1, _day(4), _day(5), 8), (2, _day(1), _day(31), 9)],
                                     "account_rk long, data_actual_date date, data_actual_end_date date, currency_rk long")
    postings = spark.createDataFrame([(_day(d), 1, 2, Decimal(d), Decimal(1)) for d in (3, 4, 4, 6, 10)],
                                     "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    looked_up = []

    def kept(df):
        looked_up.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    with patch("saldo.plans.turnover.checkpointed", kept):
        sums = turnover_sums(postings, accounts, _day(1), _day(31))
    assert sorted((r.on_date.day, r.account_rk, r.currency_rk, r.credit_amount) for r in sums.where("account_rk = 1").collect()) == [
        (3, 1, 7, 3), (4, 1, 8, 8), (6, 1, 7, 6), (10, 1, None, 10)]
    above = looked_up[0][:looked_up[0].index("Join LeftOuter")]
    assert "Aggregate" not in above


def test_sums_of_some_accounts_equal_theirs_among_all(spark):
    # Account 1 has no version after the 3rd, so its legs then count only if the other account has one.
    accounts = spark.createDataFrame([(1, _day(1), _day(3), 7), (2, _day(1), _day(31), 8)],
                                     "account_rk long, data_actual_date date, data_actual_end_date date, currency_rk long")
    pairs = [(2, 1, 2), (4, 1, 2), (5, 1, 3), (6, 3, 2), (7, 2, 2)]
    postings = spark.createDataFrame([(_day(d), c, b, Decimal(d), Decimal(1)) for d, c, b in pairs],
                                     "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    every = turnover_sums(postings, accounts, _day(1), _day(31))
    some = turnover_sums(postings, accounts, _day(1), _day(31), spark.createDataFrame([(1,)], "account_rk long"))
    assert set(some.collect()) == set(every.where("account_rk = 1").collect())
    assert sorted(r.on_date.day for r in some.collect()) == [2, 4]
