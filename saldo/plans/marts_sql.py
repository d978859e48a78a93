"""Reference SQL (DuckDB dialect) for the daily marts and Form 101.

Written in a different form from the Spark plans: correlated lookups instead
of pre-aggregated joins, and a streak formula for balances (each known-side
account-day adds the signed movement of its unbroken streak of days to the
opening balance when the streak starts on the first day of the range).
"""

from saldo.sources.feeds_sql import with_clean


def rate_on(currency: str, day: str) -> str:
    return f"""coalesce((SELECT r.reduced_cource FROM clean_rate_feed r
        WHERE r.currency_rk = {currency} AND r.data_actual_date <= {day}
          AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= {day})
        ORDER BY r.data_actual_date DESC LIMIT 1), 1)"""


def turnover_ctes(lo: str, hi: str, name: str = "turnover") -> str:
    return f"""
kept AS (
    SELECT p.* FROM clean_posting_feed p
    WHERE p.oper_date BETWEEN DATE '{lo}' AND DATE '{hi}'
      AND EXISTS (SELECT 1 FROM clean_account_feed a
                  WHERE (a.account_rk = p.credit_account_rk OR a.account_rk = p.debet_account_rk)
                    AND a.data_actual_date <= p.oper_date AND a.data_actual_end_date >= p.oper_date)
),
legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           coalesce(credit_amount, 0) AS cr, CAST(0 AS DECIMAL(23,8)) AS db FROM kept
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), coalesce(debet_amount, 0) FROM kept
),
leg_sums AS (
    SELECT on_date, account_rk, CAST(sum(cr) AS DECIMAL(23,8)) AS cr, CAST(sum(db) AS DECIMAL(23,8)) AS db
    FROM legs GROUP BY on_date, account_rk
),
leg_rates AS (
    SELECT s.*, CAST({rate_on('''(SELECT a.currency_rk FROM clean_account_feed a
            WHERE a.account_rk = s.account_rk AND a.data_actual_date <= s.on_date
              AND a.data_actual_end_date >= s.on_date ORDER BY a.data_actual_date DESC LIMIT 1)''', 's.on_date')}
            AS DECIMAL(14,8)) AS rate
    FROM leg_sums s
),
{name} AS (
    SELECT on_date, account_rk,
           cr AS credit_amount, CAST(cr * rate AS DECIMAL(23,8)) AS credit_amount_rub,
           db AS debet_amount, CAST(db * rate AS DECIMAL(23,8)) AS debet_amount_rub
    FROM leg_rates
)"""


def seed_ctes(day: str = "2017-12-31", name: str = "seed") -> str:
    return f"""
{name} AS (
    SELECT on_date, account_rk, balance_out,
           CAST(balance_out * CAST({rate_on('b.currency_rk', 'b.on_date')} AS DECIMAL(14,8)) AS DECIMAL(23,8))
             AS balance_out_rub
    FROM clean_balance_feed b WHERE on_date = DATE '{day}'
)"""


def balance_ctes(lo: str, hi: str, seed: str = "seed", turnover: str = "turnover", name: str = "balances") -> str:
    return f"""
{name}_days AS (
    SELECT CAST(d AS DATE) AS on_date FROM range(DATE '{lo}', DATE '{hi}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
{name}_acct AS (
    SELECT d.on_date, a.account_rk, arg_max_null(a.char_type, a.data_actual_date) AS char_type
    FROM {name}_days d JOIN clean_account_feed a
      ON a.data_actual_date <= d.on_date AND a.data_actual_end_date >= d.on_date
    GROUP BY d.on_date, a.account_rk
),
{name}_x AS (
    SELECT x.on_date, x.account_rk,
           CASE WHEN x.char_type = 'А' THEN 1 WHEN x.char_type = 'П' THEN -1 END AS sgn,
           coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0) AS mv,
           coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0) AS mv_rub
    FROM {name}_acct x LEFT JOIN {turnover} t ON t.on_date = x.on_date AND t.account_rk = x.account_rk
),
{name}_starts AS (
    SELECT k.account_rk, k.on_date FROM {name}_x k
    WHERE k.sgn IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM {name}_x y WHERE y.account_rk = k.account_rk AND y.on_date = k.on_date - 1 AND y.sgn IS NOT NULL)
),
{name}_streak AS (
    SELECT k.*, (SELECT max(s.on_date) FROM {name}_starts s
                 WHERE s.account_rk = k.account_rk AND s.on_date <= k.on_date) AS s
    FROM {name}_x k
),
{name} AS (
    SELECT k.on_date, k.account_rk,
      CAST(CASE WHEN k.sgn IS NOT NULL THEN
        (CASE WHEN k.s = DATE '{lo}' THEN coalesce(p.balance_out, 0) ELSE 0 END)
        + (SELECT sum(y.sgn * y.mv) FROM {name}_x y
           WHERE y.account_rk = k.account_rk AND y.on_date BETWEEN k.s AND k.on_date) END AS DECIMAL(23,8))
        AS balance_out,
      CAST(CASE WHEN k.sgn IS NOT NULL THEN
        (CASE WHEN k.s = DATE '{lo}' THEN coalesce(p.balance_out_rub, 0) ELSE 0 END)
        + (SELECT sum(y.sgn * y.mv_rub) FROM {name}_x y
           WHERE y.account_rk = k.account_rk AND y.on_date BETWEEN k.s AND k.on_date) END AS DECIMAL(23,8))
        AS balance_out_rub
    FROM {name}_streak k
    LEFT JOIN {seed} p ON p.account_rk = k.account_rk AND p.on_date = DATE '{lo}' - 1
)"""


def f101_ctes(lo: str, hi: str, balances: str, turnover: str, name: str = "f101") -> str:
    m = []
    for fam, src, zero in (("balance_in", "bi.balance_out_rub", False), ("turn_deb", "t.deb", True),
                           ("turn_cre", "t.cre", True), ("balance_out", "bo.balance_out_rub", False)):
        v = f"coalesce({src}, 0)" if zero else src
        m.append(f"CAST(sum(CASE WHEN a.currency_code IN ('810', '643') THEN {v} ELSE 0 END) AS DECIMAL(23,8)) AS {fam}_rub")
        m.append(f"CAST(sum(CASE WHEN a.currency_code NOT IN ('810', '643') THEN {v} ELSE 0 END) AS DECIMAL(23,8)) AS {fam}_val")
        m.append(f"CAST(sum({v}) AS DECIMAL(23,8)) AS {fam}_total")
    measures = ",\n           ".join(m)
    return f"""
{name}_acc AS (
    SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
        FROM clean_account_feed a
        WHERE data_actual_date <= DATE '{hi}' AND data_actual_end_date >= DATE '{lo}'
    ) WHERE rn = 1
),
{name}_chart AS (
    SELECT ledger_text, chapter FROM (
        SELECT CAST(ledger_account AS VARCHAR) AS ledger_text, chapter,
               row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS rn
        FROM clean_ledger_feed
        WHERE start_date <= DATE '{hi}' AND (end_date IS NULL OR end_date >= DATE '{lo}')
    ) WHERE rn = 1
),
{name}_turn AS (
    SELECT account_rk, sum(debet_amount_rub) AS deb, sum(credit_amount_rub) AS cre
    FROM {turnover} WHERE on_date BETWEEN DATE '{lo}' AND DATE '{hi}' GROUP BY account_rk
),
{name} AS (
    SELECT DATE '{lo}' AS from_date, DATE '{hi}' AS to_date, l.chapter, substr(a.account_number, 1, 5) AS ledger_account,
           a.char_type AS characteristic,
           {measures}
    FROM {name}_acc a
    LEFT JOIN {name}_chart l ON l.ledger_text = substr(a.account_number, 1, 5)
    LEFT JOIN {name}_turn t ON t.account_rk = a.account_rk
    LEFT JOIN {balances} bi ON bi.account_rk = a.account_rk AND bi.on_date = DATE '{lo}' - 1
    LEFT JOIN {balances} bo ON bo.account_rk = a.account_rk AND bo.on_date = DATE '{hi}'
    GROUP BY l.chapter, substr(a.account_number, 1, 5), a.char_type
)"""


FILL_TURNOVER_DAY_SQL = with_clean(turnover_ctes("2018-01-09", "2018-01-09") + "\nSELECT * FROM turnover")
FILL_TURNOVER_RANGE_SQL = with_clean(turnover_ctes("2018-01-01", "2018-01-31") + "\nSELECT * FROM turnover")
SEED_OPENING_BALANCE_SQL = with_clean(seed_ctes() + "\nSELECT * FROM seed")
FILL_BALANCE_DAY_SQL = with_clean(
    turnover_ctes("2018-01-01", "2018-01-01") + "," + seed_ctes() + ","
    + balance_ctes("2018-01-01", "2018-01-01") + "\nSELECT * FROM balances"
)
FILL_BALANCE_RANGE_SQL = with_clean(
    turnover_ctes("2018-01-01", "2018-01-31") + "," + seed_ctes() + ","
    + balance_ctes("2018-01-01", "2018-01-31") + "\nSELECT * FROM balances"
)
FILL_F101_REPORT_SQL = with_clean(
    turnover_ctes("2018-01-01", "2018-01-31") + "," + seed_ctes() + ","
    + balance_ctes("2018-01-01", "2018-01-31") + ","
    + "all_balances AS (SELECT * FROM seed UNION ALL SELECT * FROM balances),"
    + f101_ctes("2018-01-01", "2018-01-31", "all_balances", "turnover") + "\nSELECT * FROM f101"
)
