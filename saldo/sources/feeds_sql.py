"""Reference SQL (DuckDB dialect) for the usable rows of each feed.

``CLEAN_FEEDS_SQL`` is a list of common table expressions over the raw feed
tables; the reference SQL of the marts and reports builds on it.  Tests run it
against the same Parquet tables as the Spark plans and compare the results.
"""

CLEAN_FEEDS_SQL = r"""
clean_posting_feed AS (
    SELECT CAST(strptime(oper_date, '%d-%m-%Y') AS DATE) AS oper_date,
           credit_account_rk, debet_account_rk, credit_amount, debet_amount
    FROM posting_feed
    WHERE regexp_full_match(oper_date, '\d{1,2}-\d{1,2}-\d{4}')
      AND try_strptime(oper_date, '%d-%m-%Y') IS NOT NULL
      AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
),
clean_account_feed AS (
    SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
    FROM (
        SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY line_no DESC) AS rn
        FROM account_feed
        WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
          AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL
          AND currency_code IS NOT NULL
          AND length(account_number) <= 20 AND length(char_type) <= 1 AND length(currency_code) <= 3
    ) WHERE rn = 1
),
clean_balance_feed AS (
    SELECT on_date, account_rk, currency_rk, balance_out
    FROM (
        SELECT CAST(strptime(on_date, '%d.%m.%Y') AS DATE) AS on_date, account_rk, currency_rk, balance_out,
               row_number() OVER (PARTITION BY CAST(strptime(on_date, '%d.%m.%Y') AS DATE), account_rk
                                  ORDER BY line_no DESC) AS rn
        FROM balance_feed
        WHERE account_rk IS NOT NULL
          AND regexp_full_match(on_date, '\d{1,2}\.\d{1,2}\.\d{4}')
          AND try_strptime(on_date, '%d.%m.%Y') IS NOT NULL
    ) WHERE rn = 1
),
clean_currency_feed AS (
    SELECT currency_rk, data_actual_date, data_actual_end_date,
           substr(coalesce(currency_code, ''), 1, 3) AS currency_code,
           substr(coalesce(code_iso_char, ''), 1, 3) AS code_iso_char
    FROM (
        SELECT *, row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY line_no DESC) AS rn
        FROM currency_feed
        WHERE currency_rk IS NOT NULL AND data_actual_date IS NOT NULL
    ) WHERE rn = 1
),
clean_rate_feed AS (
    SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
    FROM (
        SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY line_no DESC) AS rn
        FROM rate_feed
        WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
          AND (code_iso_num IS NULL OR length(code_iso_num) <= 3)
    ) WHERE rn = 1
),
clean_ledger_feed AS (
    SELECT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account,
           ledger1_account_name, ledger_account, ledger_account_name, characteristic, start_date, end_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY line_no DESC) AS rn
        FROM ledger_feed
        WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL
          AND coalesce(length(chapter), 0) <= 16
          AND coalesce(length(chapter_name), 0) <= 255 AND coalesce(length(section_name), 0) <= 255
          AND coalesce(length(subsection_name), 0) <= 255 AND coalesce(length(ledger_account_name), 0) <= 255
          AND coalesce(length(ledger1_account_name), 0) <= 153 AND coalesce(length(characteristic), 0) <= 1
    ) WHERE rn = 1
)
"""


def with_clean(body: str) -> str:
    """A full query: the clean-feed expressions followed by ``body`` (more CTEs and a SELECT)."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return "WITH " + CLEAN_FEEDS_SQL.strip() + "\n" + body
    return "WITH " + CLEAN_FEEDS_SQL.strip() + ",\n" + body


CLEAN_POSTING_FEED_SQL = with_clean("SELECT * FROM clean_posting_feed")
CLEAN_ACCOUNT_FEED_SQL = with_clean("SELECT * FROM clean_account_feed")
CLEAN_BALANCE_FEED_SQL = with_clean("SELECT * FROM clean_balance_feed")
CLEAN_CURRENCY_FEED_SQL = with_clean("SELECT * FROM clean_currency_feed")
CLEAN_RATE_FEED_SQL = with_clean("SELECT * FROM clean_rate_feed")
CLEAN_LEDGER_FEED_SQL = with_clean("SELECT * FROM clean_ledger_feed")
