"""Specifications of the six raw feeds and of their warehouse tables.

Each feed names its upsert key, the warehouse table it loads, the text limits
of its columns and the checks a usable row must pass.  Cleaning, quarantine,
quality counts and the loaders all read these specs, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import dmy_is_valid, parse_dmy


@dataclass(frozen=True)
class Check:
    """One usability check: ``failed`` is true for a row that breaks it."""

    column: str
    problem: str  # 'missing', 'too_long' or 'bad_date'
    failed: Column


@dataclass(frozen=True)
class FeedSpec:
    name: str                       # raw feed table name
    table: str                      # warehouse table the loader writes
    key: tuple[str, ...]            # upsert key, in its stated order
    columns: dict[str, str]         # warehouse column -> Spark type
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    date_columns: dict[str, str] = field(default_factory=dict)  # text column -> separator
    clip: tuple[str, ...] = ()      # codes cut to 3 characters, NULL becomes ''
    encoding: str = "UTF-8"
    upsert: bool = True

    @property
    def task_id(self) -> str:
        return f"load_{self.table.upper()}"

    def checks(self) -> list[Check]:
        out: list[Check] = []
        for c in self.required:
            if c in self.date_columns:
                out.append(Check(c, "missing", F.col(c).isNull()))
                out.append(Check(c, "bad_date", F.col(c).isNotNull() & ~dmy_is_valid(F.col(c), self.date_columns[c])))
            elif c not in self.clip:
                out.append(Check(c, "missing", F.col(c).isNull()))
        for c, n in self.limits.items():
            if c not in self.clip:
                out.append(Check(c, "too_long", F.coalesce(F.length(F.col(c)) > n, F.lit(False))))
        return out

    def usable(self) -> Column:
        bad = [ch.failed for ch in self.checks()]
        return ~F.greatest(*bad) if len(bad) > 1 else ~bad[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Parse dates and clip codes; the result has the warehouse columns plus line_no and supplied, if given."""
        cols = []
        for c, t in self.columns.items():
            e = F.col(c)
            if c in self.date_columns:
                e = parse_dmy(e, self.date_columns[c])
            elif c in self.clip:
                e = F.substring(F.coalesce(e, F.lit("")), 1, 3)
            cols.append(e.cast(t).alias(c))
        return df.select(*cols, *[c for c in ("line_no", "supplied") if c in df.columns])


POSTING = FeedSpec(
    name="posting_feed",
    table="ds.ft_posting_f",
    key=(),
    columns={
        "oper_date": "date",
        "credit_account_rk": "bigint",
        "debet_account_rk": "bigint",
        "credit_amount": "decimal(23,8)",
        "debet_amount": "decimal(23,8)",
    },
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
    date_columns={"oper_date": "-"},
    upsert=False,
)

BALANCE = FeedSpec(
    name="balance_feed",
    table="ds.ft_balance_f",
    key=("on_date", "account_rk"),
    columns={
        "on_date": "date",
        "account_rk": "bigint",
        "currency_rk": "bigint",
        "balance_out": "decimal(23,8)",
    },
    required=("on_date", "account_rk"),
    date_columns={"on_date": "."},
)

ACCOUNT = FeedSpec(
    name="account_feed",
    table="ds.md_account_d",
    key=("data_actual_date", "account_rk"),
    columns={
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "account_rk": "bigint",
        "account_number": "string",
        "char_type": "string",
        "currency_rk": "bigint",
        "currency_code": "string",
    },
    required=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    limits={"account_number": 20, "char_type": 1, "currency_code": 3},
)

CURRENCY = FeedSpec(
    name="currency_feed",
    table="ds.md_currency_d",
    key=("currency_rk", "data_actual_date"),
    columns={
        "currency_rk": "bigint",
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_code": "string",
        "code_iso_char": "string",
    },
    required=("currency_rk", "data_actual_date"),
    clip=("currency_code", "code_iso_char"),
    encoding="cp1252",
)

RATE = FeedSpec(
    name="rate_feed",
    table="ds.md_exchange_rate_d",
    key=("data_actual_date", "currency_rk"),
    columns={
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_rk": "bigint",
        "reduced_cource": "decimal(14,8)",
        "code_iso_num": "string",
    },
    required=("data_actual_date", "currency_rk"),
    limits={"code_iso_num": 3},
)

LEDGER = FeedSpec(
    name="ledger_feed",
    table="ds.md_ledger_account_s",
    key=("ledger_account", "start_date"),
    columns={
        "chapter": "string",
        "chapter_name": "string",
        "section_number": "int",
        "section_name": "string",
        "subsection_name": "string",
        "ledger1_account": "int",
        "ledger1_account_name": "string",
        "ledger_account": "int",
        "ledger_account_name": "string",
        "characteristic": "string",
        "start_date": "date",
        "end_date": "date",
    },
    required=("ledger_account", "start_date"),
    limits={
        "chapter": 16,
        "chapter_name": 255,
        "section_name": 255,
        "subsection_name": 255,
        "ledger1_account_name": 153,
        "ledger_account_name": 255,
        "characteristic": 1,
    },
)

# The load chain runs the feeds in this fixed order.
LOAD_ORDER = (BALANCE, POSTING, ACCOUNT, CURRENCY, RATE, LEDGER)
KEYED_FEEDS = (ACCOUNT, BALANCE, CURRENCY, RATE, LEDGER)
SPECS = {s.name: s for s in LOAD_ORDER}
