"""Column expressions shared by all jobs: dates, validity, money."""

from saldo.functions.dates import (
    parse_dmy,
    parse_iso_date,
    report_period,
    shift_days,
)
from saldo.functions.money import (
    currency_class,
    is_rouble,
    money,
    money_product,
    rate_or_one,
    signed_movement,
)
from saldo.functions.validity import overlaps, valid_closed, valid_open

__all__ = [
    "parse_dmy",
    "parse_iso_date",
    "report_period",
    "shift_days",
    "currency_class",
    "is_rouble",
    "money",
    "money_product",
    "rate_or_one",
    "signed_movement",
    "overlaps",
    "valid_closed",
    "valid_open",
]
