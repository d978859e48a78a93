"""Broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side above this many rows is left to the planner (sort-merge join).
BROADCAST_ROW_LIMIT = 2_000_000
# Rows of a key and two dates are small enough for more.
BROADCAST_RANGE_LIMIT = 5_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    Used for the rate and chart-of-accounts tables, whose size is fixed by the
    number of currencies and ledger accounts rather than by the data volume.
    The count is a cheap job over a dimension; above the limit the join falls
    back to a shuffle join chosen by the planner.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
