"""saldo: a Spark-native bank-ledger warehouse.

Raw feeds of postings, balances, accounts, currencies, exchange rates and the
chart of accounts are cleaned and loaded; daily account turnover and balances
are derived with point-in-time currency conversion; and the monthly trial
balance (Form 101) is built, exported to CSV and re-imported.  Every job is a
DataFrame plan over a whole date range, so it runs the same on one machine and
on a large cluster.
"""

__all__ = ["constants"]
