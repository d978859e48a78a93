"""Domain constants of the ledger.

Values here must match the bank's conventions exactly, so they are stated
plainly in one place.
"""

from datetime import date

# Account side codes are Cyrillic letters: U+0410 (asset) and U+041F (liability).
ASSET = "А"
LIABILITY = "П"

# Numeric currency codes of the rouble (old and current ISO codes).
ROUBLE_CODES = ("810", "643")

# Width of the ledger (second-order balance) account: a prefix of the account number.
LEDGER_WIDTH = 5

# Opening-balance date and the first quarter of 2018 the jobs are run for by default.
SEED_DAY = date(2017, 12, 31)
JANUARY = (date(2018, 1, 1), date(2018, 1, 31))
FEBRUARY = (date(2018, 2, 1), date(2018, 2, 28))
QUARTER = (date(2018, 1, 1), date(2018, 3, 31))
REPORT_DAY = date(2018, 2, 1)
QUARTER_REPORT_DAYS = (date(2018, 2, 1), date(2018, 3, 1), date(2018, 4, 1))

# Money is stored as decimal(23,8); rates as decimal(14,8).
MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
