"""Form 101 CSV import: per-file all or nothing, parsing and audit rows."""

import pytest

from saldo import entrypoints as E
from saldo.plans.reports_sql import EXPORT_F101_CSV_SQL
from saldo.warehouse.store import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck


def test_export_audit_against_sql(spark, tmp_path):
    d = data_dir("sf0.001")
    got = E.export_f101_csv(spark, d, warehouse=Warehouse(spark, str(tmp_path / "wh")))
    assert_same_rows(got, duck(d), EXPORT_F101_CSV_SQL)
