"""Reference SQL (DuckDB dialect) for quarantine, quality counts, duplicate keys and inverted versions."""

from saldo.sources.feeds_sql import with_clean

_DMY_POSTING = r"(regexp_full_match(oper_date, '\d{1,2}-\d{1,2}-\d{4}') AND try_strptime(oper_date, '%d-%m-%Y') IS NOT NULL)"
_DMY_BALANCE = r"(regexp_full_match(on_date, '\d{1,2}\.\d{1,2}\.\d{4}') AND try_strptime(on_date, '%d.%m.%Y') IS NOT NULL)"

QUARANTINE_POSTING_FEED_SQL = f"""
SELECT * FROM (
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
           CASE WHEN oper_date IS NULL THEN 'oper_date_missing'
                WHEN NOT {_DMY_POSTING} THEN 'oper_date_invalid'
                WHEN credit_account_rk IS NULL THEN 'credit_account_missing'
                WHEN debet_account_rk IS NULL THEN 'debet_account_missing' END AS reason
    FROM posting_feed
) WHERE reason IS NOT NULL"""


def _checks():
    out = []

    def miss(feed, cols):
        for c in cols:
            out.append(f"SELECT '{feed}' AS feed, line_no, '{c}' AS column_name, 'missing' AS problem FROM {feed} WHERE {c} IS NULL")

    def long(feed, limits):
        for c, n in limits:
            out.append(f"SELECT '{feed}', line_no, '{c}', 'too_long' FROM {feed} WHERE length({c}) > {n}")

    miss("account_feed", ["data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
                          "currency_rk", "currency_code"])
    long("account_feed", [("account_number", 20), ("char_type", 1), ("currency_code", 3)])
    miss("balance_feed", ["on_date", "account_rk"])
    out.append(f"SELECT 'balance_feed', line_no, 'on_date', 'bad_date' FROM balance_feed "
               f"WHERE on_date IS NOT NULL AND NOT {_DMY_BALANCE}")
    miss("currency_feed", ["currency_rk", "data_actual_date"])
    miss("rate_feed", ["data_actual_date", "currency_rk"])
    long("rate_feed", [("code_iso_num", 3)])
    miss("ledger_feed", ["ledger_account", "start_date"])
    long("ledger_feed", [("chapter", 16), ("chapter_name", 255), ("section_name", 255), ("subsection_name", 255),
                         ("ledger1_account_name", 153), ("ledger_account_name", 255), ("characteristic", 1)])
    return "\nUNION ALL ".join(out)


FEED_QUARANTINE_SQL = "SELECT * FROM (" + _checks() + ")"

_POSTING_CHECKS = f"""
SELECT 'posting_feed' AS feed, 'oper_date' AS column_name, 'missing' AS problem, count(*) AS bad_rows
  FROM posting_feed WHERE oper_date IS NULL
UNION ALL SELECT 'posting_feed', 'oper_date', 'bad_date', count(*) FROM posting_feed
  WHERE oper_date IS NOT NULL AND NOT {_DMY_POSTING}
UNION ALL SELECT 'posting_feed', 'credit_account_rk', 'missing', count(*) FROM posting_feed WHERE credit_account_rk IS NULL
UNION ALL SELECT 'posting_feed', 'debet_account_rk', 'missing', count(*) FROM posting_feed WHERE debet_account_rk IS NULL
UNION ALL SELECT 'posting_feed', '', 'repeated', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM posting_feed
  GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount)"""


def _superseded(feed, usable, key):
    return (f"SELECT '{feed}', '', 'superseded', count(*) FROM (SELECT line_no, max(line_no) OVER "
            f"(PARTITION BY {key}) AS top FROM {feed} WHERE {usable}) WHERE line_no < top")


_USABLE = {
    "account_feed": ("data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL "
                     "AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL "
                     "AND currency_code IS NOT NULL AND length(account_number) <= 20 AND length(char_type) <= 1 "
                     "AND length(currency_code) <= 3", "data_actual_date, account_rk"),
    "balance_feed": (f"account_rk IS NOT NULL AND {_DMY_BALANCE}",
                     "CAST(strptime(on_date, '%d.%m.%Y') AS DATE), account_rk"),
    "currency_feed": ("currency_rk IS NOT NULL AND data_actual_date IS NOT NULL", "currency_rk, data_actual_date"),
    "rate_feed": ("data_actual_date IS NOT NULL AND currency_rk IS NOT NULL "
                  "AND (code_iso_num IS NULL OR length(code_iso_num) <= 3)", "data_actual_date, currency_rk"),
    "ledger_feed": ("ledger_account IS NOT NULL AND start_date IS NOT NULL AND coalesce(length(chapter), 0) <= 16 "
                    "AND coalesce(length(chapter_name), 0) <= 255 AND coalesce(length(section_name), 0) <= 255 "
                    "AND coalesce(length(subsection_name), 0) <= 255 AND coalesce(length(ledger1_account_name), 0) <= 153 "
                    "AND coalesce(length(ledger_account_name), 0) <= 255 AND coalesce(length(characteristic), 0) <= 1",
                    "ledger_account, start_date"),
}

FEED_QUALITY_REPORT_SQL = "SELECT * FROM (" + (
    "SELECT feed, column_name, problem, count(*) AS bad_rows FROM (" + _checks() + ") GROUP BY ALL"
    + "\nUNION ALL " + _POSTING_CHECKS
    + "".join("\nUNION ALL " + _superseded(f, u, k) for f, (u, k) in _USABLE.items())
) + ") WHERE bad_rows > 0"


def _dups(feed, key_exprs, body_cols, where):
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key_exprs)
    present = " AND ".join(f"({k}) IS NOT NULL" for k in key_exprs)
    body = ", ".join(body_cols)
    return (f"SELECT '{feed}' AS feed, {key_text} AS key_text, count(*) AS rows, max(line_no) AS last_line_no, "
            f"count(DISTINCT ({body})) AS distinct_rows FROM {feed} WHERE {present} {where} "
            f"GROUP BY {key_text} HAVING count(*) > 1")


_BAL_DATE = f"CASE WHEN {_DMY_BALANCE} THEN CAST(strptime(on_date, '%d.%m.%Y') AS DATE) END"

DUPLICATE_FEED_KEYS_SQL = "\nUNION ALL ".join([
    _dups("account_feed", ["data_actual_date", "account_rk"],
          ["data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type", "currency_rk",
           "currency_code"], ""),
    _dups("balance_feed", [_BAL_DATE, "account_rk"], ["on_date", "account_rk", "currency_rk", "balance_out"], ""),
    _dups("currency_feed", ["currency_rk", "data_actual_date"],
          ["currency_rk", "data_actual_date", "data_actual_end_date", "currency_code", "code_iso_char"], ""),
    _dups("rate_feed", ["data_actual_date", "currency_rk"],
          ["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num"], ""),
    _dups("ledger_feed", ["ledger_account", "start_date"],
          ["chapter", "chapter_name", "section_number", "section_name", "subsection_name", "ledger1_account",
           "ledger1_account_name", "ledger_account", "ledger_account_name", "characteristic", "start_date",
           "end_date"], ""),
])

INVERTED_VALIDITY_INTERVALS_SQL = with_clean("""
SELECT 'account_feed' AS feed, CAST(data_actual_date AS VARCHAR) || '|' || CAST(account_rk AS VARCHAR) AS key_text,
       data_actual_date AS start_date, data_actual_end_date AS end_date
  FROM clean_account_feed WHERE data_actual_end_date < data_actual_date
UNION ALL SELECT 'currency_feed', CAST(currency_rk AS VARCHAR) || '|' || CAST(data_actual_date AS VARCHAR),
       data_actual_date, data_actual_end_date FROM clean_currency_feed WHERE data_actual_end_date < data_actual_date
UNION ALL SELECT 'rate_feed', CAST(data_actual_date AS VARCHAR) || '|' || CAST(currency_rk AS VARCHAR),
       data_actual_date, data_actual_end_date FROM clean_rate_feed WHERE data_actual_end_date < data_actual_date
UNION ALL SELECT 'ledger_feed', CAST(ledger_account AS VARCHAR) || '|' || CAST(start_date AS VARCHAR),
       start_date, end_date FROM clean_ledger_feed WHERE end_date < start_date""")
