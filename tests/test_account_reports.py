"""Timelines, average balances, causes of the balance gap and sent reports against plain versions."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from saldo import entrypoints as E
from saldo.operators.versions import account_timeline
from tests.conftest import data_dir, rows_of

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_timeline(spark):
    first = date(2018, 1, 1)
    # (account, start, end) in days after the first: nested, touching, apart, inverted, open to the end of time.
    versions = [(1, 0, 20), (1, 5, 8), (1, 8, 10), (2, 0, 3), (2, 4, 6), (2, 9, 9), (3, 5, 2), (4, 0, 9), (4, 1, 9), (4, 2, 3), (5, -40000, -39990)]
    rows = [(a, first + s * DAY, first + e * DAY, f"{a}-{s}") for a, s, e in versions] + [(6, first, date(9999, 12, 31), "6-0")]
    df = spark.createDataFrame(rows, "account_rk long, data_actual_date date, data_actual_end_date date, account_number string")
    got = account_timeline(df).select("account_rk", "valid_from", "valid_to", "account_number").collect()
    assert [tuple(r)[1:] for r in got if r[0] == 6] == [(first, date(9999, 12, 31), "6-0")]
    days = defaultdict(dict)
    for a, s, e in versions:
        for d in range(s, e + 1):
            days[a][d] = max(days[a].get(d, s), s)
    want = set()
    for a, of in days.items():
        for d in sorted(of):
            if of.get(d - 1) != of[d]:
                end = d
                while of.get(end + 1) == of[d]:
                    end += 1
                want.add((a, first + d * DAY, first + end * DAY, f"{a}-{of[d]}"))
    assert {tuple(r) for r in got if r[0] != 6} == want


def test_average_balances(spark, folder):
    held = defaultdict(list)
    for r in E.fill_balance_range(spark, folder, *E.QUARTER).collect():
        held[r["on_date"].replace(day=1), r["account_rk"]].append((r["balance_out"], r["balance_out_rub"]))
    for r in E.average_daily_balances(spark, folder).collect():
        known = [x for x in held.pop((r["month"], r["account_rk"])) if x[0] is not None]
        mean = [(sum(x) / len(x)).quantize(Decimal("1e-8"), ROUND_HALF_UP) for x in zip(*known)] or [None, None]
        low, high = (f((b for b, _ in known), default=None) for f in (min, max))
        assert tuple(r)[2:] == (len(known), *mean, low, high)
    assert not held


def test_gap_causes_add_up(spark, folder):
    rows = E.balance_gap_causes(spark, folder).orderBy("on_date").collect()
    assert len(rows) == 90
    for before, r in zip([None, *rows], rows):
        assert r["change"] == r["unequal_legs"] + r["unbooked_legs"] + r["closed_accounts"] + r["changed_sides"]
        assert before is None or r["change"] == r["gap"] - before["gap"]
    gaps = {r["on_date"]: r["difference"] for r in E.balance_sheet_equation(spark, folder).collect()}
    assert gaps == {r["on_date"]: r["gap"] for r in rows if r["on_date"].month == 1}
    assert all(any(r[c] for r in rows) for c in ("unequal_legs", "closed_accounts"))
