"""Reports, checks and multi-period jobs against their reference SQL."""

import pytest

from saldo import entrypoints as E
from saldo.plans import marts_sql, reports_sql as R
from saldo.warehouse.store import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("out_of_range_postings", R.OUT_OF_RANGE_POSTINGS_SQL),
    ("account_activity_profile", R.ACCOUNT_ACTIVITY_PROFILE_SQL),
    ("accounts_valid_on_day", R.ACCOUNTS_VALID_ON_DAY_SQL),
    ("ledger_chart_on_day", R.LEDGER_CHART_ON_DAY_SQL),
    ("daily_rate_asof", R.DAILY_RATE_ASOF_SQL),
    ("rate_gap_days", R.RATE_GAP_DAYS_SQL),
    ("overlapping_rate_versions", R.OVERLAPPING_RATE_VERSIONS_SQL),
    ("accounts_overlapping_period", R.ACCOUNTS_OVERLAPPING_PERIOD_SQL),
    ("overlapping_account_versions", R.OVERLAPPING_ACCOUNT_VERSIONS_SQL),
    ("account_currency_consistency", R.ACCOUNT_CURRENCY_CONSISTENCY_SQL),
    ("balance_currency_mismatch", R.BALANCE_CURRENCY_MISMATCH_SQL),
    ("orphan_postings", R.ORPHAN_POSTINGS_SQL),
    ("monthly_account_turnover", R.MONTHLY_ACCOUNT_TURNOVER_SQL),
    ("top_accounts_by_turnover", R.TOP_ACCOUNTS_BY_TURNOVER_SQL),
    ("daily_debit_credit_totals", R.DAILY_DEBIT_CREDIT_TOTALS_SQL),
    ("approx_daily_active_accounts", R.APPROX_DAILY_ACTIVE_ACCOUNTS_SQL),
    ("account_openings_closings", R.ACCOUNT_OPENINGS_CLOSINGS_SQL),
    ("account_ledger_mapping", R.ACCOUNT_LEDGER_MAPPING_SQL),
    ("unmapped_ledger_accounts", R.UNMAPPED_LEDGER_ACCOUNTS_SQL),
    ("balance_sheet_equation", R.BALANCE_SHEET_EQUATION_SQL),
    ("balance_roll_forward_check", R.BALANCE_ROLL_FORWARD_CHECK_SQL),
    ("dormant_accounts", R.DORMANT_ACCOUNTS_SQL),
    ("currency_position_daily", R.CURRENCY_POSITION_DAILY_SQL),
    ("wrong_sign_balances", R.WRONG_SIGN_BALANCES_SQL),
    ("account_daily_statement", R.ACCOUNT_DAILY_STATEMENT_SQL),
    ("balance_as_of_date", R.BALANCE_AS_OF_DATE_SQL),
    ("ledger_daily_turnover", R.LEDGER_DAILY_TURNOVER_SQL),
    ("account_reactivations", R.ACCOUNT_REACTIVATIONS_SQL),
    ("ledger_correspondence", R.LEDGER_CORRESPONDENCE_SQL),
    ("supplied_balance_check", R.SUPPLIED_BALANCE_CHECK_SQL),
    ("revalue_foreign_balances", R.REVALUE_FOREIGN_BALANCES_SQL),
]

JOB_CASES = [
    ("fill_turnover_day", marts_sql.FILL_TURNOVER_DAY_SQL),
    ("fill_balance_day", marts_sql.FILL_BALANCE_DAY_SQL),
    ("fill_f101_range", R.FILL_F101_RANGE_SQL),
    ("f101_side_totals", R.F101_SIDE_TOTALS_SQL),
    ("f101_continuity_check", R.F101_CONTINUITY_CHECK_SQL),
    ("load_and_close_quarter", R.FILL_F101_RANGE_SQL),
    ("month_close", R.MONTH_CLOSE_SQL),
    ("f101_csv_round_trip", marts_sql.FILL_F101_REPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(feed_dir):
    return duck(feed_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report(spark, feed_dir, con, name, sql):
    assert_same_rows(getattr(E, name)(spark, feed_dir), con, sql)


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job(spark, feed_dir, con, name, sql, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert_same_rows(getattr(E, name)(spark, feed_dir, warehouse=wh), con, sql)
