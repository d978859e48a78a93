"""Reference SQL (DuckDB dialect) for the reports and checks.

Each constant is a complete query over the raw feed tables, built on the
clean-feed and mart expressions of :mod:`saldo.sources.feeds_sql` and
:mod:`saldo.plans.marts_sql`.
"""

from saldo.plans.marts_sql import balance_ctes, f101_ctes, rate_on, seed_ctes, turnover_ctes
from saldo.sources.feeds_sql import with_clean

JAN = ("2018-01-01", "2018-01-31")
Q1 = ("2018-01-01", "2018-03-31")


def _jan_marts() -> str:
    return turnover_ctes(*JAN) + "," + seed_ctes() + "," + balance_ctes(*JAN)


def _days(lo: str, hi: str, name: str = "days") -> str:
    return (f"{name} AS (SELECT CAST(d AS DATE) AS on_date FROM "
            f"range(DATE '{lo}', DATE '{hi}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))")


def _chosen_account_days(lo: str, hi: str) -> str:
    return _days(lo, hi, "cd_days") + f""",
chosen_days AS (
    SELECT d.on_date, a.account_rk, arg_max_null(a.char_type, a.data_actual_date) AS char_type,
           arg_max_null(a.currency_code, a.data_actual_date) AS currency_code,
           arg_max_null(a.currency_rk, a.data_actual_date) AS currency_rk,
           arg_max_null(a.account_number, a.data_actual_date) AS account_number
    FROM cd_days d JOIN clean_account_feed a ON a.data_actual_date <= d.on_date AND a.data_actual_end_date >= d.on_date
    GROUP BY d.on_date, a.account_rk
)"""


OUT_OF_RANGE_POSTINGS_SQL = with_clean("""
SELECT oper_date, CASE WHEN oper_date < DATE '2018-01-01' THEN 'before' ELSE 'after' END AS side,
       count(*) AS postings, CAST(sum(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(sum(debet_amount) AS DECIMAL(23,8)) AS debet_amount
FROM clean_posting_feed WHERE oper_date < DATE '2018-01-01' OR oper_date > DATE '2018-03-31'
GROUP BY oper_date""")

ACCOUNT_ACTIVITY_PROFILE_SQL = with_clean("""
legs AS (SELECT credit_account_rk AS account_rk, 1 AS c, 0 AS d, oper_date FROM clean_posting_feed
         UNION ALL SELECT debet_account_rk, 0, 1, oper_date FROM clean_posting_feed)
SELECT account_rk, CAST(sum(c) AS BIGINT) AS credit_legs, CAST(sum(d) AS BIGINT) AS debit_legs,
       min(oper_date) AS first_day, max(oper_date) AS last_day, count(DISTINCT oper_date) AS active_days,
       account_rk IN (SELECT account_rk FROM clean_account_feed) AS known
FROM legs GROUP BY account_rk""")

ACCOUNTS_VALID_ON_DAY_SQL = with_clean("""
v AS (SELECT * FROM clean_account_feed
      WHERE data_actual_date <= DATE '2018-02-15' AND data_actual_end_date >= DATE '2018-02-15')
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code,
       data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk) AS chosen
FROM v""")

LEDGER_CHART_ON_DAY_SQL = with_clean("""
v AS (SELECT * FROM clean_ledger_feed
      WHERE start_date <= DATE '2018-02-15' AND (end_date IS NULL OR end_date >= DATE '2018-02-15'))
SELECT ledger_account, arg_max_null(chapter, start_date) AS chapter, arg_max_null(characteristic, start_date) AS characteristic,
       arg_max_null(ledger_account_name, start_date) AS ledger_account_name, max(start_date) AS start_date,
       count(*) AS versions
FROM v GROUP BY ledger_account""")

_RATE_GRID = _days("2017-12-31", "2018-03-31") + """,
cur AS (SELECT DISTINCT currency_rk FROM clean_rate_feed),
grid AS (SELECT c.currency_rk, d.on_date FROM cur c, days d),
chosen AS (
    SELECT g.currency_rk, g.on_date,
           (SELECT max(r.data_actual_date) FROM clean_rate_feed r WHERE r.currency_rk = g.currency_rk
              AND r.data_actual_date <= g.on_date AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date))
             AS source_date
    FROM grid g
),
priced AS (
    SELECT c.*, (SELECT r.reduced_cource FROM clean_rate_feed r
                 WHERE r.currency_rk = c.currency_rk AND r.data_actual_date = c.source_date) AS rate
    FROM chosen c
)"""

DAILY_RATE_ASOF_SQL = with_clean(_RATE_GRID + """
SELECT currency_rk, on_date, CAST(coalesce(rate, 1) AS DECIMAL(14,8)) AS reduced_cource, source_date,
       (source_date IS NULL OR rate IS NULL) AS is_default
FROM priced""")

RATE_GAP_DAYS_SQL = with_clean(_RATE_GRID + """
SELECT currency_rk, on_date, CASE WHEN source_date IS NULL THEN 'no_version' ELSE 'null_rate' END AS reason
FROM priced WHERE source_date IS NULL OR rate IS NULL""")

OVERLAPPING_RATE_VERSIONS_SQL = with_clean(_days("2017-12-31", "2018-03-31") + """
SELECT r.currency_rk, d.on_date, count(*) AS versions, max(r.data_actual_date) AS chosen_date,
       arg_max_null(r.reduced_cource, r.data_actual_date) AS chosen_rate,
       min(r.reduced_cource) AS lowest_rate, max(r.reduced_cource) AS highest_rate
FROM days d JOIN clean_rate_feed r ON r.data_actual_date <= d.on_date
  AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= d.on_date)
GROUP BY r.currency_rk, d.on_date HAVING count(*) >= 2""")

ACCOUNTS_OVERLAPPING_PERIOD_SQL = with_clean(_days(*JAN) + """,
v AS (SELECT * FROM clean_account_feed WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01')
SELECT account_rk, count(*) AS versions, max(data_actual_date) AS chosen_start,
       (SELECT count(*) FROM days d WHERE EXISTS (SELECT 1 FROM clean_account_feed a WHERE a.account_rk = v.account_rk
          AND a.data_actual_date <= d.on_date AND a.data_actual_end_date >= d.on_date)) AS valid_days
FROM v GROUP BY account_rk""")

OVERLAPPING_ACCOUNT_VERSIONS_SQL = with_clean(_days(*Q1) + """
SELECT a.account_rk, d.on_date, count(*) AS versions, max(a.data_actual_date) AS chosen_start,
       count(DISTINCT a.char_type) > 1 AS sides_differ
FROM days d JOIN clean_account_feed a ON a.data_actual_date <= d.on_date AND a.data_actual_end_date >= d.on_date
GROUP BY a.account_rk, d.on_date HAVING count(*) >= 2""")

ACCOUNT_CURRENCY_CONSISTENCY_SQL = with_clean("""
x AS (SELECT a.account_rk, a.data_actual_date, a.currency_rk, a.currency_code,
             (SELECT c.currency_code FROM clean_currency_feed c WHERE c.currency_rk = a.currency_rk
                AND c.data_actual_date <= a.data_actual_date
                AND (c.data_actual_end_date IS NULL OR c.data_actual_end_date >= a.data_actual_date)
              ORDER BY c.data_actual_date DESC LIMIT 1) AS reference_code
      FROM clean_account_feed a)
SELECT * FROM x WHERE reference_code IS NULL OR currency_code <> reference_code""")

BALANCE_CURRENCY_MISMATCH_SQL = with_clean("""
x AS (SELECT b.account_rk, b.currency_rk AS balance_currency_rk,
             (SELECT a.currency_rk FROM clean_account_feed a WHERE a.account_rk = b.account_rk
                AND a.data_actual_date <= b.on_date AND a.data_actual_end_date >= b.on_date
              ORDER BY a.data_actual_date DESC LIMIT 1) AS account_currency_rk,
             EXISTS (SELECT 1 FROM clean_account_feed a WHERE a.account_rk = b.account_rk
                AND a.data_actual_date <= b.on_date AND a.data_actual_end_date >= b.on_date) AS known
      FROM clean_balance_feed b WHERE b.on_date = DATE '2017-12-31')
SELECT account_rk, balance_currency_rk, account_currency_rk,
       CASE WHEN NOT known THEN 'unknown_account' WHEN balance_currency_rk IS NULL THEN 'missing_currency'
            ELSE 'mismatch' END AS problem
FROM x WHERE NOT known OR balance_currency_rk IS NULL OR balance_currency_rk <> account_currency_rk""")

_VALID = """EXISTS (SELECT 1 FROM clean_account_feed a WHERE a.account_rk = {acc}
             AND a.data_actual_date <= p.oper_date AND a.data_actual_end_date >= p.oper_date)"""

ORPHAN_POSTINGS_SQL = with_clean(f"""
x AS (SELECT p.*, {_VALID.format(acc='p.credit_account_rk')} AS cv, {_VALID.format(acc='p.debet_account_rk')} AS dv
      FROM clean_posting_feed p WHERE p.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31')
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CASE WHEN NOT cv AND NOT dv THEN 'both' WHEN NOT cv THEN 'credit' ELSE 'debit' END AS missing
FROM x WHERE NOT cv OR NOT dv""")

MONTHLY_ACCOUNT_TURNOVER_SQL = with_clean(turnover_ctes(*Q1) + """
SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month,
       CAST(sum(credit_amount) AS DECIMAL(23,8)) AS credit_amount, CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(sum(debet_amount) AS DECIMAL(23,8)) AS debet_amount, CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       count(*) AS active_days
FROM turnover GROUP BY account_rk, date_trunc('month', on_date)""")

TOP_ACCOUNTS_BY_TURNOVER_SQL = with_clean(turnover_ctes(*Q1) + """,
m AS (SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month,
             CAST(CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) + CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS DECIMAL(23,8)) AS turnover_rub
      FROM turnover GROUP BY account_rk, date_trunc('month', on_date)),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY turnover_rub DESC, account_rk) AS INTEGER) AS rank,
             account_rk, turnover_rub FROM m)
SELECT * FROM r WHERE rank <= 10""")

DAILY_DEBIT_CREDIT_TOTALS_SQL = with_clean(turnover_ctes(*JAN) + """,
s AS (SELECT on_date, CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debit_rub,
             CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub FROM turnover GROUP BY on_date),
c AS (SELECT oper_date AS on_date, count(*) AS postings FROM kept GROUP BY oper_date)
SELECT c.on_date, c.postings, s.debit_rub, s.credit_rub, CAST(s.debit_rub - s.credit_rub AS DECIMAL(23,8)) AS difference
FROM c JOIN s USING (on_date)""")

APPROX_DAILY_ACTIVE_ACCOUNTS_SQL = with_clean(turnover_ctes(*Q1) + """,
t AS (SELECT oper_date AS on_date, credit_account_rk AS a FROM kept UNION ALL SELECT oper_date, debet_account_rk FROM kept)
SELECT k.on_date, k.postings, (SELECT count(DISTINCT a) FROM t WHERE t.on_date = k.on_date) AS accounts
FROM (SELECT oper_date AS on_date, count(*) AS postings FROM kept GROUP BY oper_date) k""")

ACCOUNT_OPENINGS_CLOSINGS_SQL = with_clean(_days("2017-12-31", "2018-04-01", "all_days") + "," + _days(*Q1) + """,
act AS (SELECT DISTINCT a.account_rk, d.on_date FROM all_days d JOIN clean_account_feed a
          ON a.data_actual_date <= d.on_date AND a.data_actual_end_date >= d.on_date)
SELECT d.on_date,
  (SELECT count(*) FROM act x WHERE x.on_date = d.on_date
     AND NOT EXISTS (SELECT 1 FROM act y WHERE y.account_rk = x.account_rk AND y.on_date = d.on_date - 1)) AS opened,
  (SELECT count(*) FROM act x WHERE x.on_date = d.on_date
     AND NOT EXISTS (SELECT 1 FROM act y WHERE y.account_rk = x.account_rk AND y.on_date = d.on_date + 1)) AS closed
FROM days d""")

_MAPPING = """
acc AS (SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
        FROM clean_account_feed a WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01')
        WHERE rn = 1),
chart AS (SELECT * FROM (SELECT CAST(ledger_account AS VARCHAR) AS ledger_text, chapter, ledger_account_name,
          row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS rn FROM clean_ledger_feed
          WHERE start_date <= DATE '2018-01-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-01')) WHERE rn = 1),
mapping AS (SELECT a.account_rk, a.account_number, substr(a.account_number, 1, 5) AS ledger_account, l.chapter,
                   l.ledger_account_name, a.char_type AS characteristic,
                   CASE WHEN a.currency_code IN ('810', '643') THEN 'rub' ELSE 'val' END AS currency_class,
                   l.ledger_text IS NOT NULL AS mapped
            FROM acc a LEFT JOIN chart l ON l.ledger_text = substr(a.account_number, 1, 5))"""

ACCOUNT_LEDGER_MAPPING_SQL = with_clean(_MAPPING + """
SELECT account_rk, account_number, ledger_account, chapter, ledger_account_name, characteristic, currency_class
FROM mapping""")

UNMAPPED_LEDGER_ACCOUNTS_SQL = with_clean(_MAPPING + """
SELECT ledger_account, count(*) AS accounts, count(*) FILTER (WHERE currency_class = 'rub') AS rub_accounts
FROM mapping WHERE NOT mapped GROUP BY ledger_account""")

BALANCE_SHEET_EQUATION_SQL = with_clean(_jan_marts() + "," + _chosen_account_days(*JAN) + """
SELECT b.on_date,
       CAST(coalesce(sum(b.balance_out_rub) FILTER (WHERE c.char_type = 'А'), 0) AS DECIMAL(23,8)) AS asset_total,
       CAST(coalesce(sum(b.balance_out_rub) FILTER (WHERE c.char_type = 'П'), 0) AS DECIMAL(23,8)) AS liability_total,
       CAST(coalesce(sum(b.balance_out_rub) FILTER (WHERE c.char_type = 'А'), 0)
            - coalesce(sum(b.balance_out_rub) FILTER (WHERE c.char_type = 'П'), 0) AS DECIMAL(23,8)) AS difference,
       count(*) AS accounts,
       count(*) FILTER (WHERE c.char_type IS NULL OR c.char_type NOT IN ('А', 'П')) AS unknown_side
FROM balances b LEFT JOIN chosen_days c USING (on_date, account_rk) GROUP BY b.on_date""")

BALANCE_ROLL_FORWARD_CHECK_SQL = with_clean(_jan_marts() + "," + _chosen_account_days(*JAN) + """,
mv AS (SELECT c.account_rk, sum(CASE WHEN c.char_type = 'А' THEN coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
                                    WHEN c.char_type = 'П' THEN coalesce(t.credit_amount_rub, 0) - coalesce(t.debet_amount_rub, 0) END) AS m
       FROM chosen_days c LEFT JOIN turnover t USING (on_date, account_rk) GROUP BY c.account_rk),
acc AS (SELECT account_rk, count(balance_out) AS known_days FROM balances GROUP BY account_rk),
x AS (SELECT a.account_rk,
             CAST(coalesce((SELECT s.balance_out_rub FROM seed s WHERE s.account_rk = a.account_rk), 0) AS DECIMAL(23,8)) AS opening,
             CAST(coalesce(mv.m, 0) AS DECIMAL(23,8)) AS movement,
             (SELECT b.balance_out_rub FROM balances b WHERE b.account_rk = a.account_rk AND b.on_date = DATE '2018-01-31') AS closing,
             31 - a.known_days AS gap_days
      FROM acc a LEFT JOIN mv USING (account_rk))
SELECT account_rk, opening, movement, closing, CAST(gap_days AS BIGINT) AS gap_days,
       CAST(closing - opening - movement AS DECIMAL(23,8)) AS difference FROM x""")

DORMANT_ACCOUNTS_SQL = with_clean(_jan_marts() + "," + _chosen_account_days(*JAN) + """,
full_month AS (SELECT account_rk FROM chosen_days GROUP BY account_rk HAVING count(*) = 31)
SELECT f.account_rk, (SELECT substr(c.account_number, 1, 5) FROM chosen_days c
                      WHERE c.account_rk = f.account_rk AND c.on_date = DATE '2018-01-31') AS ledger_account,
       (SELECT b.balance_out_rub FROM balances b WHERE b.account_rk = f.account_rk AND b.on_date = DATE '2018-01-31')
         AS balance_out_rub
FROM full_month f WHERE f.account_rk NOT IN (SELECT account_rk FROM turnover)""")

CURRENCY_POSITION_DAILY_SQL = with_clean(_jan_marts() + "," + _chosen_account_days(*JAN) + """
SELECT b.on_date, c.currency_rk, c.char_type AS characteristic,
       CAST(sum(b.balance_out) AS DECIMAL(23,8)) AS balance_out, CAST(sum(b.balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub,
       count(*) AS accounts
FROM balances b JOIN chosen_days c USING (on_date, account_rk)
WHERE c.currency_code NOT IN ('810', '643') GROUP BY b.on_date, c.currency_rk, c.char_type""")

WRONG_SIGN_BALANCES_SQL = with_clean(_jan_marts() + "," + _chosen_account_days(*JAN) + """,
neg AS (SELECT b.*, c.char_type FROM balances b JOIN chosen_days c USING (on_date, account_rk) WHERE b.balance_out < 0)
SELECT account_rk, min(on_date) AS first_day, arg_min_null(char_type, on_date) AS characteristic, count(*) AS negative_days,
       min(balance_out) AS lowest_balance,
       min(on_date) FILTER (WHERE balance_out = (SELECT min(n2.balance_out) FROM neg n2 WHERE n2.account_rk = neg.account_rk))
         AS lowest_day
FROM neg GROUP BY account_rk""")

ACCOUNT_DAILY_STATEMENT_SQL = with_clean(_jan_marts() + """,
allb AS (SELECT * FROM seed UNION ALL SELECT * FROM balances)
SELECT t.account_rk, t.on_date, p.balance_out AS opening, t.debet_amount AS debit, t.credit_amount AS credit,
       b.balance_out AS closing, p.balance_out_rub AS opening_rub, t.debet_amount_rub AS debit_rub,
       t.credit_amount_rub AS credit_rub, b.balance_out_rub AS closing_rub
FROM turnover t JOIN balances b USING (on_date, account_rk)
LEFT JOIN allb p ON p.account_rk = t.account_rk AND p.on_date = t.on_date - 1""")

BALANCE_AS_OF_DATE_SQL = with_clean(turnover_ctes(*Q1) + "," + seed_ctes() + "," + balance_ctes(*Q1) + """,
cand AS (SELECT * FROM seed UNION ALL SELECT * FROM balances WHERE on_date <= DATE '2018-02-20')
SELECT account_rk, max(on_date) AS as_of, arg_max_null(balance_out, on_date) AS balance_out,
       arg_max_null(balance_out_rub, on_date) AS balance_out_rub
FROM cand GROUP BY account_rk""")


def _f101_quarter() -> str:
    parts = [turnover_ctes(*Q1), seed_ctes(), balance_ctes(*Q1),
             "allb AS (SELECT * FROM seed UNION ALL SELECT * FROM balances)"]
    for i, (lo, hi) in enumerate((("2018-01-01", "2018-01-31"), ("2018-02-01", "2018-02-28"),
                                  ("2018-03-01", "2018-03-31"))):
        parts.append(f101_ctes(lo, hi, "allb", "turnover", name=f"r{i}"))
    parts.append("report AS (SELECT * FROM r0 UNION ALL SELECT * FROM r1 UNION ALL SELECT * FROM r2)")
    return ",".join(parts)


FILL_F101_RANGE_SQL = with_clean(_f101_quarter() + "\nSELECT * FROM report")

F101_SIDE_TOTALS_SQL = with_clean(_f101_quarter() + """
SELECT from_date, to_date, chapter, characteristic,
       CAST(sum(balance_in_total) AS DECIMAL(23,8)) AS balance_in, CAST(sum(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb,
       CAST(sum(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre, CAST(sum(balance_out_total) AS DECIMAL(23,8)) AS balance_out,
       count(DISTINCT ledger_account) AS ledger_accounts
FROM report GROUP BY from_date, to_date, chapter, characteristic""")

MONTH_CLOSE_SQL = with_clean(
    turnover_ctes("2018-01-01", "2018-02-28") + "," + seed_ctes() + "," + balance_ctes("2018-01-01", "2018-02-28")
    + ",allb AS (SELECT * FROM seed UNION ALL SELECT * FROM balances),"
    + f101_ctes("2018-02-01", "2018-02-28", "allb", "turnover") + "\nSELECT * FROM f101")

QUARTER_TURNOVER_SQL = with_clean(turnover_ctes(*Q1) + "\nSELECT * FROM turnover")
QUARTER_BALANCES_SQL = with_clean(
    turnover_ctes(*Q1) + "," + seed_ctes() + "," + balance_ctes(*Q1) + "\nSELECT * FROM balances")
RESTATED_BALANCES_SQL = with_clean(
    turnover_ctes(*JAN) + "," + seed_ctes() + "," + balance_ctes(*JAN)
    + "\nSELECT * FROM balances WHERE on_date >= DATE '2018-01-15'")

EXPORT_F101_CSV_SQL = with_clean(
    turnover_ctes(*JAN) + "," + seed_ctes() + "," + balance_ctes(*JAN)
    + ",allb AS (SELECT * FROM seed UNION ALL SELECT * FROM balances),"
    + f101_ctes(*JAN, "allb", "turnover")
    + "\nSELECT 'export_to_csv' AS task_id, 'SUCCESS' AS status, count(*) AS records_processed FROM f101")

LEDGER_DAILY_TURNOVER_SQL = with_clean(turnover_ctes(*JAN) + "," + _chosen_account_days(*JAN) + """,
x AS (SELECT t.on_date, substr(c.account_number, 1, 5) AS ledger_account, c.char_type AS characteristic,
             t.debet_amount_rub, t.credit_amount_rub
      FROM turnover t LEFT JOIN chosen_days c USING (on_date, account_rk))
SELECT x.on_date,
       (SELECT arg_max_null(l.chapter, l.start_date) FROM clean_ledger_feed l
         WHERE CAST(l.ledger_account AS VARCHAR) = x.ledger_account AND l.start_date <= x.on_date
           AND (l.end_date IS NULL OR l.end_date >= x.on_date)) AS chapter,
       x.ledger_account, x.characteristic, count(*) AS accounts,
       CAST(sum(x.debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(sum(x.credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub
FROM x GROUP BY ALL""")

ACCOUNT_REACTIVATIONS_SQL = with_clean(turnover_ctes(*Q1) + "," + seed_ctes() + "," + balance_ctes(*Q1) + """,
allb AS (SELECT * FROM seed UNION ALL SELECT * FROM balances),
sound AS (SELECT * FROM clean_account_feed WHERE data_actual_date <= data_actual_end_date),
gaps AS (
    SELECT DISTINCT s.account_rk, s.data_actual_end_date AS closed_on,
           (SELECT min(n.data_actual_date) FROM sound n
            WHERE n.account_rk = s.account_rk AND n.data_actual_date > s.data_actual_end_date) AS reopened_on
    FROM sound s WHERE NOT EXISTS (SELECT 1 FROM sound o WHERE o.account_rk = s.account_rk
        AND o.data_actual_date <= s.data_actual_end_date + 1 AND o.data_actual_end_date > s.data_actual_end_date)
)
SELECT g.account_rk, closed_on, reopened_on, CAST(reopened_on - closed_on - 1 AS BIGINT) AS gap_days,
       b.balance_out AS balance_before, b.balance_out_rub AS balance_before_rub,
       a.balance_out AS balance_after, a.balance_out_rub AS balance_after_rub
FROM gaps g LEFT JOIN allb b ON b.account_rk = g.account_rk AND b.on_date = g.closed_on
LEFT JOIN allb a ON a.account_rk = g.account_rk AND a.on_date = g.reopened_on
WHERE reopened_on IS NOT NULL""")

F101_CONTINUITY_CHECK_SQL = with_clean(_f101_quarter() + """,
pairs AS (
    SELECT m.d AS from_date, l.chapter, l.ledger_account, l.characteristic,
      coalesce((SELECT sum(p.balance_out_total) FROM report p WHERE p.to_date = m.d - 1 AND p.chapter IS NOT DISTINCT FROM l.chapter
        AND p.ledger_account IS NOT DISTINCT FROM l.ledger_account AND p.characteristic IS NOT DISTINCT FROM l.characteristic), 0) AS o,
      coalesce((SELECT sum(p.balance_in_total) FROM report p WHERE p.from_date = m.d AND p.chapter IS NOT DISTINCT FROM l.chapter
        AND p.ledger_account IS NOT DISTINCT FROM l.ledger_account AND p.characteristic IS NOT DISTINCT FROM l.characteristic), 0) AS i
    FROM (VALUES (DATE '2018-02-01'), (DATE '2018-03-01')) m(d),
         (SELECT DISTINCT chapter, ledger_account, characteristic FROM report) l
)
SELECT from_date, chapter, ledger_account, characteristic, CAST(o AS DECIMAL(23,8)) AS previous_out,
       CAST(i AS DECIMAL(23,8)) AS balance_in, CAST(i - o AS DECIMAL(23,8)) AS difference
FROM pairs WHERE i <> o""")


def _version(column: str, account: str) -> str:
    return f"""(SELECT {column} FROM clean_account_feed a WHERE a.account_rk = {account} AND a.data_actual_date <= k.oper_date
        AND a.data_actual_end_date >= k.oper_date ORDER BY a.data_actual_date DESC LIMIT 1)"""


LEDGER_CORRESPONDENCE_SQL = with_clean(turnover_ctes(*Q1) + f""",
sides AS (
    SELECT k.*, {_version("substr(a.account_number, 1, 5)", "k.debet_account_rk")} AS dl,
           {_version("substr(a.account_number, 1, 5)", "k.credit_account_rk")} AS cl,
           {_version("a.currency_rk", "k.debet_account_rk")} AS dc, {_version("a.currency_rk", "k.credit_account_rk")} AS cc
    FROM kept k
),
priced AS (
    SELECT s.*, CAST({rate_on("s.dc", "s.oper_date")} AS DECIMAL(14,8)) AS dr, CAST({rate_on("s.cc", "s.oper_date")} AS DECIMAL(14,8)) AS cr
    FROM sides s
)
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, dl AS debit_ledger, cl AS credit_ledger, count(*) AS postings,
       CAST(sum(coalesce(debet_amount, 0) * dr) AS DECIMAL(23,8)) AS debit_rub,
       CAST(sum(coalesce(credit_amount, 0) * cr) AS DECIMAL(23,8)) AS credit_rub
FROM priced GROUP BY ALL""")

SUPPLIED_BALANCE_CHECK_SQL = with_clean(turnover_ctes(*Q1) + "," + seed_ctes() + "," + balance_ctes(*Q1) + """
SELECT s.on_date, s.account_rk, s.balance_out AS supplied_balance, b.balance_out AS computed_balance,
       CAST(s.balance_out - b.balance_out AS DECIMAL(23,8)) AS difference
FROM clean_balance_feed s LEFT JOIN balances b ON b.on_date = s.on_date AND b.account_rk = s.account_rk
WHERE s.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'""")

REVALUE_FOREIGN_BALANCES_SQL = with_clean(
    turnover_ctes(*Q1) + "," + seed_ctes() + "," + balance_ctes(*Q1) + "," + _chosen_account_days(*Q1) + f""",
held AS (
    SELECT b.*, c.currency_rk, CAST({rate_on("c.currency_rk", "b.on_date")} AS DECIMAL(14,8)) AS rate
    FROM balances b JOIN chosen_days c ON c.on_date = b.on_date AND c.account_rk = b.account_rk
    WHERE b.on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31') AND c.currency_code NOT IN ('810', '643')
)
SELECT on_date, account_rk, currency_rk, balance_out, rate, CAST(balance_out * rate AS DECIMAL(23,8)) AS revalued_rub,
       balance_out_rub AS carried_rub, CAST(CAST(balance_out * rate AS DECIMAL(23,8)) - balance_out_rub AS DECIMAL(23,8)) AS difference
FROM held""")
