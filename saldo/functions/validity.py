"""Validity predicates of versioned dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(day) -> Column:
    return day if isinstance(day, Column) else F.lit(day)


def valid_closed(start: Column, end: Column, day: date | Column) -> Column:
    """start <= day <= end; a NULL end never matches."""
    d = _d(day)
    return (start <= d) & (end >= d)


def valid_open(start: Column, end: Column, day: date | Column) -> Column:
    """start <= day and (end is NULL or end >= day)."""
    d = _d(day)
    return (start <= d) & (end.isNull() | (end >= d))


def overlaps(start: Column, end: Column, lo: date, hi: date) -> Column:
    """Version touches some day of [lo, hi] by its bounds (NULL end is open)."""
    return (start <= F.lit(hi)) & (end.isNull() | (end >= F.lit(lo)))
