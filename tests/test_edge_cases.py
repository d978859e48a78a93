"""Edge cases of the ledger rules on small, made-up ledgers."""

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from saldo.functions.dates import report_period
from saldo.plans.balances import balances_between
from saldo.plans.turnover import turnover
from saldo.warehouse.store import Warehouse

ACC = ("data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
       "char_type string, currency_rk bigint, currency_code string")
POST = ("oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), "
        "debet_amount decimal(23,8)")
RATE = ("data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), "
        "code_iso_num string")
D1, D2, D3 = date(2018, 1, 1), date(2018, 1, 2), date(2018, 1, 3)


def _acc(spark, rows):
    return spark.createDataFrame(rows, ACC)


def _rates(spark):
    return spark.createDataFrame([(date(2017, 1, 1), None, 2, D("10"), "840")], RATE)


def _t(df):
    return sorted((r["on_date"], r["account_rk"], float(r["credit_amount"]), float(r["credit_amount_rub"]),
                   float(r["debet_amount"]), float(r["debet_amount_rub"])) for r in df.collect())


def test_one_account_on_both_legs_takes_both(spark):
    acc = _acc(spark, [(D1, date(2050, 12, 31), 1, "40702810000000000001", "П", 1, "810")])
    p = spark.createDataFrame([(D1, 1, 1, D("5"), D("7"))], POST)
    assert _t(turnover(p, acc, _rates(spark), D1, D1)) == [(D1, 1, 5.0, 5.0, 7.0, 7.0)]


def test_posting_kept_when_one_account_valid(spark):
    acc = _acc(spark, [(D1, date(2050, 12, 31), 1, "30114840000000000001", "А", 2, "840")])
    p = spark.createDataFrame([(D1, 1, 9, D("2"), D("3")), (D1, 8, 9, D("100"), D("100"))], POST)
    # Account 9 has no version: its leg is kept at rate 1; the posting between 8 and 9 is dropped.
    assert _t(turnover(p, acc, _rates(spark), D1, D1)) == [(D1, 1, 2.0, 20.0, 0.0, 0.0), (D1, 9, 0.0, 0.0, 3.0, 3.0)]


def test_overlapping_versions_and_orphan_legs(spark):
    acc = _acc(spark, [(D1, D2, 1, "30114840000000000001", "А", 2, "840"),
                       (D2, date(2050, 12, 31), 1, "30114840000000000001", "П", 1, "810"),
                       (D1, date(2050, 12, 31), 2, "40702810000000000002", "П", 1, "810")])
    p = spark.createDataFrame([(d, c, e, D("1.5"), D("2.25")) for d in (D1, D2) for c, e in ((1, 2), (2, 7), (7, 8))], POST)
    # On the second day the later-starting (rouble) version is used; the posting between 7 and 8 is dropped.
    assert _t(turnover(p, acc, _rates(spark), D1, D3)) == [
        (d, *row) for d, roubles in ((D1, 15.0), (D2, 1.5))
        for row in ((1, 1.5, roubles, 0.0, 0.0), (2, 1.5, 1.5, 2.25, 2.25), (7, 0.0, 0.0, 2.25, 2.25))]


def test_busy_account_reaches_the_versions_as_one_row_a_day(spark):
    acc = _acc(spark, [(D1, date(2050, 12, 31), 1, "40702810000000000001", "П", 1, "810")])
    p = spark.range(20_000).select(F.lit(D1).alias("oper_date"), F.lit(1).cast("long").alias("credit_account_rk"),
                                   (F.col("id") % 50 + 100).alias("debet_account_rk"),
                                   F.lit(D("1")).cast("decimal(23,8)").alias("credit_amount"),
                                   F.lit(D("2")).cast("decimal(23,8)").alias("debet_amount"))
    got = _t(turnover(p, acc, _rates(spark), D1, D1))
    assert got == [(D1, 1, 20000.0, 20000.0, 0.0, 0.0)] + [(D1, a, 0.0, 0.0, 800.0, 800.0) for a in range(100, 150)]


def _bal(spark, acc, turn, seed_rows):
    seed = spark.createDataFrame(seed_rows, "on_date date, account_rk bigint, balance_out decimal(23,8), "
                                            "balance_out_rub decimal(23,8)")
    t = spark.createDataFrame(turn, "on_date date, account_rk bigint, credit_amount decimal(23,8), "
                                    "credit_amount_rub decimal(23,8), debet_amount decimal(23,8), "
                                    "debet_amount_rub decimal(23,8)")
    b = balances_between(seed, acc, t, D1, D3)
    return sorted((r["on_date"], r["account_rk"], None if r["balance_out"] is None else float(r["balance_out"]))
                  for r in b.collect())


def test_unknown_side_gives_null_and_restarts_from_zero(spark):
    acc = _acc(spark, [(D1, D1, 1, "30102810000000000001", "А", 1, "810"),
                       (D2, D2, 1, "30102810000000000001", "A", 1, "810"),  # Latin A
                       (D3, D3, 1, "30102810000000000001", "А", 1, "810")])
    turn = [(d, 1, D("1"), D("1"), D("4"), D("4")) for d in (D1, D2, D3)]
    got = _bal(spark, acc, turn, [(date(2017, 12, 31), 1, D("100"), D("100"))])
    assert got == [(D1, 1, 103.0), (D2, 1, None), (D3, 1, 3.0)]


def test_gap_day_has_no_row_and_restarts(spark):
    acc = _acc(spark, [(D1, D1, 1, "40702810000000000001", "П", 1, "810"),
                       (D3, D3, 1, "40702810000000000001", "П", 1, "810")])
    turn = [(D1, 1, D("5"), D("5"), D("0"), D("0")), (D3, 1, D("2"), D("2"), D("0"), D("0"))]
    got = _bal(spark, acc, turn, [(date(2017, 12, 31), 1, D("10"), D("10"))])
    assert got == [(D1, 1, 15.0), (D3, 1, 2.0)]


def test_inverted_version_is_never_valid(spark):
    acc = _acc(spark, [(D3, D1, 1, "40702810000000000001", "П", 1, "810")])
    assert _bal(spark, acc, [], []) == []


def test_replacing_a_day_that_became_empty_clears_it(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = spark.createDataFrame([(D1, 1, D("1"), D("1"), D("0"), D("0")), (D2, 1, D("2"), D("2"), D("0"), D("0"))],
                              "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
                              "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    wh.replace_slices(t, "dm.dm_account_turnover_f", [{"on_date": D1}, {"on_date": D2}])
    wh.replace_slices(t.where(F.col("on_date") == F.lit(D1)), "dm.dm_account_turnover_f",
                      [{"on_date": D1}, {"on_date": D2}])
    wh.replace_slices(t.where(F.col("on_date") == F.lit(D1)), "dm.dm_account_turnover_f", [{"on_date": D1}])
    assert sorted((r["on_date"], r["account_rk"]) for r in wh.read("dm.dm_account_turnover_f").collect()) == [(D1, 1)]


def test_report_period_is_not_snapped_to_months():
    assert report_period(date(2018, 2, 1)) == (date(2018, 1, 1), date(2018, 1, 31))
    assert report_period(date(2018, 3, 31)) == (date(2018, 2, 28), date(2018, 3, 30))


def test_turnover_plan_has_no_cartesian_or_python(spark):
    acc = _acc(spark, [(D1, date(2050, 12, 31), 1, "40702810000000000001", "П", 1, "810")])
    p = spark.createDataFrame([(D1, 1, 2, D("1"), D("1"))], POST)
    plan = turnover(p, acc, _rates(spark), D1, D3)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_create_warehouse_makes_typed_empty_tables(spark, tmp_path):
    from saldo.warehouse.tables import TABLES, schema_of

    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    for table in TABLES:
        df = wh.read(table)
        assert df.count() == 0
        assert [f.name for f in df.schema] == [f.name for f in schema_of(table)]
