"""A four-account ledger, made up for the test and worked out by hand, through both readings.

Accounts 1 and 2 are rouble accounts, 3 and 4 are in currency 2, whose rate
is 50 until 2018-01-09 and 60 from 2018-01-10; currency 1 has no rate.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from saldo.plans.as_written import turnover_as_written
from saldo.plans.balances import balances_between, opening_balance, opening_balance_as_written
from saldo.plans.f101 import f101_as_written, f101_period
from saldo.plans.turnover import turnover

OPEN, END = date(2017, 1, 1), date(2050, 12, 31)
LO, HI = date(2018, 1, 1), date(2018, 1, 31)
SEED = date(2017, 12, 31)
A, P = "А", "П"


@pytest.fixture(scope="module")
def ledger(spark):
    accounts = spark.createDataFrame([
        (OPEN, END, 1, "30102810000000000001", A, 1, "810"),
        (OPEN, END, 2, "40702810000000000002", P, 1, "810"),
        (OPEN, END, 3, "30114840000000000003", A, 2, "840"),
        (OPEN, END, 4, "40702840000000000004", P, 2, "840"),
    ], "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
       "char_type string, currency_rk bigint, currency_code string")
    rates = spark.createDataFrame([
        (date(2017, 12, 1), date(2018, 1, 9), 2, D("50"), "840"),
        (date(2018, 1, 10), END, 2, D("60"), "840"),
    ], "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), "
       "code_iso_num string")
    balances = spark.createDataFrame([
        (SEED, 1, 1, D("1000")), (SEED, 2, 1, D("500")), (SEED, 3, 2, D("10")), (SEED, 4, 2, D("20")),
    ], "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)")
    postings = spark.createDataFrame([
        (date(2018, 1, 9), 2, 1, D("100"), D("100")),
        (date(2018, 1, 10), 4, 3, D("2"), D("2")),
        (date(2018, 1, 10), 2, 3, D("60"), D("1")),
    ], "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), "
       "debet_amount decimal(23,8)")
    chart = spark.createDataFrame([
        (A, 30102, A, OPEN, None), (A, 30114, A, OPEN, None), (A, 40702, P, OPEN, None),
    ], "chapter string, ledger_account int, characteristic string, start_date date, end_date date")
    chart = chart.selectExpr("chapter", "cast(null as string) as ledger_account_name", "ledger_account",
                             "characteristic", "start_date", "end_date")
    return postings, accounts, rates, balances, chart


def _rows(df, cols):
    return sorted(tuple(float(r[c]) if isinstance(r[c], D) else r[c] for c in cols) for r in df.collect())


TURN = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def test_standard_turnover(ledger):
    postings, accounts, rates, _, _ = ledger
    got = _rows(turnover(postings, accounts, rates, LO, HI), TURN)
    d9, d10 = date(2018, 1, 9), date(2018, 1, 10)
    assert got == sorted([
        (d9, 1, 0, 0, 100, 100), (d9, 2, 100, 100, 0, 0), (d10, 2, 60, 60, 0, 0),
        (d10, 3, 0, 0, 3, 180), (d10, 4, 2, 120, 0, 0),
    ])


def test_as_written_turnover(ledger):
    postings, accounts, rates, _, _ = ledger
    got = _rows(turnover_as_written(postings, accounts, rates, LO, HI), TURN)
    d9, d10 = date(2018, 1, 9), date(2018, 1, 10)
    assert got == sorted([(d9, 2, 200, 10000, 200, 10000), (d10, 2, 120, 3660, 2, 61), (d10, 4, 4, 240, 4, 240)])


def _marts(ledger, as_written):
    postings, accounts, rates, balances, _ = ledger
    if as_written:
        t = turnover_as_written(postings, accounts, rates, LO, HI)
        seed = opening_balance_as_written(balances, rates, SEED)
    else:
        t = turnover(postings, accounts, rates, LO, HI)
        seed = opening_balance(balances, rates, SEED)
    return t, seed, balances_between(seed, accounts, t, LO, HI)


@pytest.mark.parametrize("as_written,expected", [
    (False, {1: (1100, 1100), 2: (660, 660), 3: (13, 680), 4: (22, 1120)}),
    (True, {1: (1000, 1000), 2: (618, 4099), 3: (10, 500), 4: (20, 1000)}),
])
def test_month_end_balances(ledger, as_written, expected):
    _, _, b = _marts(ledger, as_written)
    end = {r["account_rk"]: (float(r["balance_out"]), float(r["balance_out_rub"]))
           for r in b.where(f"on_date = '{HI}'").collect()}
    assert end == expected


MEAS = ["ledger_account", "characteristic", "balance_in_rub", "balance_in_val", "balance_in_total",
        "turn_deb_rub", "turn_deb_val", "turn_deb_total", "turn_cre_rub", "turn_cre_val", "turn_cre_total",
        "balance_out_rub", "balance_out_val", "balance_out_total"]


@pytest.mark.parametrize("as_written,expected", [
    (False, [("30102", A, 1000, 0, 1000, 100, 0, 100, 0, 0, 0, 1100, 0, 1100),
             ("30114", A, 0, 500, 500, 0, 180, 180, 0, 0, 0, 0, 680, 680),
             ("40702", P, 500, 1000, 1500, 0, 0, 0, 160, 120, 280, 660, 1120, 1780)]),
    (True, [("30102", A, 2000, 0, 2000, 0, 0, 0, 0, 0, 0, 2000, 0, 2000),
            ("30114", A, 0, 1000, 1000, 0, 0, 0, 0, 0, 0, 0, 1000, 1000),
            ("40702", P, 1000, 1000, 2000, 10061, 240, 10301, 13660, 240, 13900, 8198, 1000, 9198)]),
])
def test_form_101(ledger, as_written, expected):
    _, accounts, _, _, chart = ledger
    t, seed, b = _marts(ledger, as_written)
    plan = f101_as_written if as_written else f101_period
    report = plan(accounts, chart, seed.unionByName(b), t, date(2018, 2, 1))
    assert {r["chapter"] for r in report.collect()} == {A}
    assert _rows(report, MEAS) == sorted(expected)


def test_standard_report_balances(ledger):
    """Assets equal liabilities at both ends of the month in the standard reading."""
    _, accounts, _, _, chart = ledger
    t, seed, b = _marts(ledger, False)
    r = f101_period(accounts, chart, seed.unionByName(b), t, date(2018, 2, 1)).collect()
    for col in ("balance_in_total", "balance_out_total"):
        assets = sum(x[col] for x in r if x["characteristic"] == A)
        liabilities = sum(x[col] for x in r if x["characteristic"] == P)
        assert assets == liabilities
