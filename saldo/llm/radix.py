"""Number rows in the order of whole-number columns by a distributed radix sort.

Least significant digits come first.  Rows lie in blocks of equal size by their present
place.  A pass counts the digits within each block, keeping rows of one digit in order; the
counts of smaller digits, and of the same digit in earlier blocks, then say where each row
goes.  Blocks have the same size in every pass, however often a value repeats, and no rows
are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Bits of a digit, and rows in a block at least and at most.
DIGIT_BITS, FEWEST, MOST = 11, 1 << 12, 1 << 20


def _counting(key: str, least: int, shift: int, size: int) -> Callable[[pa.Table], pa.Table]:
    """A pass over one block: its rows in order, each with its digit and its number among the block's rows of that digit."""
    return lambda block: _counted(block, key, least, shift, size)


def _counted(block: pa.Table, key: str, least: int, shift: int, size: int) -> pa.Table:
    order = np.empty(len(block), np.int64)
    order[block.column("at").to_numpy() % size] = np.arange(len(block))
    digits = (block.column(key).to_numpy()[order].astype(np.uint64) - np.uint64(least % 2**64)) >> np.uint64(shift)
    digits = (digits & np.uint64(2**DIGIT_BITS - 1)).astype(np.uint16)
    counts = np.bincount(digits, minlength=2**DIGIT_BITS)
    by_digit = np.argsort(digits, kind="stable")  # a counting sort for 16-bit numbers
    number = np.empty(len(digits), np.int64)
    number[by_digit] = np.arange(len(digits)) - np.repeat(np.cumsum(counts) - counts, counts)
    return block.take(pa.array(order)).append_column("digit", pa.array(digits.astype(np.int32))).append_column("number", pa.array(number))


def with_place(rows: DataFrame, keys: list[str], place: str) -> DataFrame:
    """Add each row's place, from 0, in the ascending order of ``keys``, the most significant first.

    Keys are long columns without nulls, over their full range.  Rows that are equal in all
    keys follow each other in an order that a second run may change.  ``rows`` must be cheap
    to carry along: all columns travel in every pass.
    """
    columns = rows.columns
    rows = rows.select("*", F.monotonically_increasing_id().alias("at")).checkpoint()
    bounds = rows.agg(F.count("*"), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    count, ranges = bounds[0], dict(zip(keys, zip(bounds[1::2], bounds[2::2], strict=True), strict=True))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = min(MOST, max(FEWEST, -(-count // tasks)))
    # An id holds the partition above 33 bits and the row below; there is one row per partition here.
    part = F.shiftright("at", 33)
    before = rows.groupBy(part.alias("part")).count().select("part", (F.sum("count").over(W.orderBy("part")) - F.col("count")).alias("before"))
    rows = rows.join(F.broadcast(before), part == F.col("part"))
    rows = rows.select(*columns, (F.col("before") + F.col("at").bitwiseAND(2**33 - 1)).alias("at"))
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", digit int, number long"
    for key in reversed(keys):
        least, most = ranges[key]
        for shift in range(0, (most - least).bit_length() if count else 0, DIGIT_BITS):
            blocks = rows.groupBy(F.floor(F.col("at") / size).alias("block"))
            found = blocks.applyInArrow(_counting(key, least, shift, size), schema)
            found = found.withColumn("block", F.floor(F.col("at") / size)).checkpoint()
            counts = found.groupBy("digit", "block").count()
            # One row per digit.
            digits = counts.groupBy("digit").agg(F.sum("count").alias("n")).select(
                F.col("digit").alias("d"), (F.sum("n").over(W.orderBy("digit")) - F.col("n")).alias("smaller"))
            earlier = F.sum("count").over(W.partitionBy("digit").orderBy("block")) - F.col("count")
            starts = counts.withColumn("earlier", earlier).join(F.broadcast(digits), F.col("digit") == F.col("d"))
            starts = starts.select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("start"))
            rows = found.join(starts, ["digit", "block"]).select(*columns, (F.col("start") + F.col("number")).alias("at"))
    return rows.withColumnRenamed("at", place)
