import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from saldo.session import build_session

FEEDS = ("posting_feed", "account_feed", "balance_feed", "currency_feed", "rate_feed", "ledger_feed", "f101_csv_rows")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="saldo-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="saldo-tests-")})
    s.sparkContext.setLogLevel("FATAL")
    yield s


def duck(feed_dir: str):
    con = duckdb.connect()
    for t in FEEDS:
        path = os.path.join(feed_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.00000001"))))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if v is None:
        return ("n", "")
    return (type(v).__name__, str(v))


def rows_of(df) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str):
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
