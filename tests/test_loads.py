"""Feed loads: all or nothing, upsert by key, binding by header name, audit rows.

Every feed row below is made up for the test.
"""

import os
from datetime import date
from decimal import Decimal

import pytest
from saldo.warehouse.store import Warehouse


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def _audit(df):
    return [(r["task_id"], r["status"], r["records_processed"]) for r in df.collect()]


def test_stopped_refresh_keeps_the_old_table(wh, spark):
    """The second refresh fails after one of its two tasks has written its rows."""
    cols = "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)"
    old = spark.createDataFrame([(date(2018, 1, 9), 1, 2, Decimal(5), Decimal(5))], cols)
    wh.overwrite(old, "ds.ft_posting_f")
    new = spark.range(0, 2, 1, 2).selectExpr(
        "date'2018-01-10' oper_date", "if(id = 1, raise_error('stopped'), id) credit_account_rk", "id debet_account_rk",
        "cast(1 as decimal(23,8)) credit_amount", "cast(1 as decimal(23,8)) debet_amount")
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(new, "ds.ft_posting_f")
    assert wh.read("ds.ft_posting_f").collect() == old.collect()
    # A refresh may read the table that it replaces.
    wh.overwrite(wh.read("ds.ft_posting_f").unionAll(old), "ds.ft_posting_f")
    assert wh.read("ds.ft_posting_f").count() == 2


def test_slice_filter_does_not_grow_with_the_days(wh, spark):
    day = date(2018, 1, 1).toordinal()
    rows = spark.createDataFrame([(date.fromordinal(day + i), i, Decimal(i), Decimal(i)) for i in range(90)],
                                 "on_date date, account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    slices = [{"on_date": date.fromordinal(day + i)} for i in range(90)]
    wh.replace_slices(rows, "dm.dm_account_balance_f", slices)
    # Only the days that held rows and now have none are cleared; days that were not named stay.
    wh.replace_slices(rows.where("account_rk < 3"), "dm.dm_account_balance_f", slices[2:5])
    assert sorted(r[0] for r in wh.read("dm.dm_account_balance_f").select("account_rk").collect()) == [0, 1, 2, *range(5, 90)]
