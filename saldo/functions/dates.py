"""Strict date parsing and date arithmetic as column expressions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_dmy(c: Column, sep: str) -> Column:
    """Parse day-month-year text (1-2 digit day and month, 4-digit year, ``sep`` between, nothing
    else) that names a real calendar date; anything else gives NULL.

    The parts are turned round and cast.  Jobs parse the date of every posting, so text with two-digit
    days and months is cut at fixed places; a pattern, which costs several times more, reads the rest.
    """
    def at(start: int, length: int = 1) -> Column:
        return F.substring(c, start, length)

    # The cast refuses anything but digits, save after the first digit of the day.
    fixed = (F.length(c) == 10) & (at(3) == sep) & (at(6) == sep) & at(2).between("0", "9")
    turned = F.regexp_replace(c, rf"^(?:(\d{{1,2}})[{sep}](\d{{1,2}})[{sep}](\d{{4}})|(?s:.*))\z", "$3-$2-$1")
    return F.when(fixed, F.concat(at(7, 4), F.lit("-"), at(4, 2), F.lit("-"), at(1, 2))).otherwise(turned).try_cast("date")


def dmy_is_valid(c: Column, sep: str) -> Column:
    """True when :func:`parse_dmy` reads a date from ``c``."""
    return parse_dmy(c, sep).isNotNull()


def iso_is_valid(c: Column) -> Column:
    """True when ``c`` is ``yyyy-mm-dd`` text naming a real date."""
    return F.coalesce(
        F.regexp_like(c, F.lit(r"^\d{4}-\d{2}-\d{2}$"))
        & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def parse_iso_date(c: Column) -> Column:
    return F.when(iso_is_valid(c), F.try_to_date(c, "yyyy-MM-dd"))


def shift_days(day: date, n: int) -> date:
    return day + timedelta(days=n)


def _add_months(day: date, months: int) -> date:
    y, m = divmod(day.month - 1 + months, 12)
    y, m = day.year + y, m + 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return date(y, m, min(day.day, last))


def report_period(report_day: date) -> tuple[date, date]:
    """Form 101 period of a report date: one month back to the day before.

    Not snapped to a calendar month: 2018-03-31 gives 2018-02-28 .. 2018-03-30.
    """
    return _add_months(report_day, -1), report_day - timedelta(days=1)


def days_between(lo: date, hi: date) -> list[date]:
    return [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]
