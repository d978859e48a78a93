"""Schemas and layouts of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

from saldo.plans.f101 import MEASURES
from saldo.sources.specs import BALANCE as BALANCE_FEED
from saldo.sources.specs import LOAD_ORDER, POSTING


def _ddl(cols: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in cols.items())


TURNOVER = {"on_date": "date", "account_rk": "bigint", "credit_amount": "decimal(23,8)",
            "credit_amount_rub": "decimal(23,8)", "debet_amount": "decimal(23,8)", "debet_amount_rub": "decimal(23,8)"}
BALANCE = {"on_date": "date", "account_rk": "bigint", "balance_out": "decimal(23,8)", "balance_out_rub": "decimal(23,8)"}
F101 = {"from_date": "date", "to_date": "date", "chapter": "string", "ledger_account": "string",
        "characteristic": "string", **{m: "decimal(23,8)" for m in MEASURES}}
ETL_LOG = {"log_id": "string", "dag_id": "string", "task_id": "string", "start_time": "timestamp_ntz",
           "end_time": "timestamp_ntz", "status": "string", "records_processed": "bigint"}
PROCESS_LOG = {"log_id": "string", "process_name": "string", "log_date": "timestamp_ntz", "status": "string",
               "details": "string"}
POSTING_QUARANTINE = {"oper_date": "string", "credit_account_rk": "bigint", "debet_account_rk": "bigint",
                      "credit_amount": "decimal(23,8)", "debet_amount": "decimal(23,8)", "reason": "string"}
FEED_QUARANTINE = {"feed": "string", "line_no": "bigint", "column_name": "string", "problem": "string"}

# table -> (columns, partition columns)
TABLES: dict[str, tuple[dict[str, str], list[str]]] = {
    **{s.table: (dict(s.columns), []) for s in LOAD_ORDER},
    POSTING.table: (dict(POSTING.columns), ["oper_date"]),
    BALANCE_FEED.table: (dict(BALANCE_FEED.columns), ["on_date"]),
    "dm.dm_account_turnover_f": (TURNOVER, ["on_date"]),
    "dm.dm_account_balance_f": (BALANCE, ["on_date"]),
    "dm.dm_f101_round_f": (F101, ["from_date", "to_date"]),
    "dm.dm_account_turnover_f_as_written": (TURNOVER, ["on_date"]),
    "dm.dm_account_balance_f_as_written": (BALANCE, ["on_date"]),
    "dm.dm_f101_round_f_as_written": (F101, ["from_date", "to_date"]),
    "dm.dm_f101_round_f_import": ({"file_name": "string", **F101}, []),
    "logs.etl_log": (ETL_LOG, []),
    "logs.process_log": (PROCESS_LOG, []),
    "ds.ft_posting_f_quarantine": (POSTING_QUARANTINE, []),
    "ds.feed_quarantine": (FEED_QUARANTINE, []),
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(_ddl(TABLES[table][0]))
