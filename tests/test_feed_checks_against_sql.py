"""Quarantine, quality counts, duplicate keys and inverted versions against reference SQL."""

import pytest

from saldo import entrypoints as E
from saldo.sources import quality_sql as Q
from saldo.warehouse.store import Warehouse
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("quarantine_posting_feed", Q.QUARANTINE_POSTING_FEED_SQL, True),
    ("feed_quarantine", Q.FEED_QUARANTINE_SQL, True),
    ("feed_quality_report", Q.FEED_QUALITY_REPORT_SQL, False),
    ("duplicate_feed_keys", Q.DUPLICATE_FEED_KEYS_SQL, False),
    ("inverted_validity_intervals", Q.INVERTED_VALIDITY_INTERVALS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,writes", CASES, ids=[c[0] for c in CASES])
def test_feed_check(spark, tmp_path, scale, name, sql, writes):
    d = data_dir(scale)
    fn = getattr(E, name)
    df = fn(spark, d, warehouse=Warehouse(spark, str(tmp_path / "wh"))) if writes else fn(spark, d)
    assert_same_rows(df, duck(d), sql)
