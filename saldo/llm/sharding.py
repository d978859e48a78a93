"""Shards of equal bytes, tokens and rows by vector bin packing.

Groups of equal texts go to the shard whose free capacity has the largest dot
product with the group's (bytes, tokens, rows).  Groups are placed largest
first.  Two steps keep the number of placed units bounded at any corpus size:
groups under ``1 / FINE`` of a shard are bundled by the hash of their text into
``shards * FINE`` units first, and by their size there can be no more than
``3 * shards * FINE`` groups above that.  A group stays in one shard unless it is
larger than a shard may be; then its rows are dealt out in pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Units a shard is made of at least; sizes differ by about one part in so many.
FINE = 256
#: A group may fill a shard up to so many times the mean before it is dealt out.
FULL = 1.05

#: A word, for the token count: anything between white space.
WORD = r"[^\x20\x09-\x0D]+"
SIZES = ("bytes", "tokens", "rows")


def place(units: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Give each unit (unit, piece, bytes, tokens, rows) a shard and the slots before its first row."""
    total = np.maximum(units[list(SIZES)].sum().to_numpy(float), 1)
    sizes = units[list(SIZES)].to_numpy(float) / total * shards
    of = units.assign(whole=np.where(units["piece"] < 0, 0, units["piece"]))
    group = pd.DataFrame(sizes).groupby(of["unit"].to_numpy()).transform("sum").max(axis=1).to_numpy()
    of["whole"] = np.where(group > FULL, of["whole"], 0)
    keys, inverse = np.unique(of[["unit", "whole"]].to_numpy(np.int64), axis=0, return_inverse=True)
    inverse = inverse.ravel()
    weight = np.zeros((len(keys), len(SIZES)))
    np.add.at(weight, inverse, sizes)
    free, shard = np.ones((shards, len(SIZES))), np.zeros(len(keys), np.int32)
    for k in np.lexsort((keys[:, 1], keys[:, 0], -weight.max(axis=1))):
        shard[k] = np.argmax(free @ weight[k])
        free[shard[k]] -= weight[k]
    out = units[["unit", "piece"]].assign(shard=shard[inverse], rows=units["rows"])
    out = out.sort_values(["shard", "unit", "piece"], ignore_index=True)
    out["first"] = out.groupby("shard")["rows"].cumsum() - out["rows"]
    return out[["unit", "piece", "shard", "first"]]


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    overhead: int = 8) -> DataFrame:
    """Deal all rows out to ``shards`` shards whose bytes, words and rows are nearly equal.

    Returns (key, size, text_crc32, shard, slot).  ``size`` is the UTF-8 length of
    the text plus ``overhead``; slots count from 0 without gaps in each shard.
    Equal texts share a shard if they fit.  A null text has size ``overhead``, no
    checksum and is equal to other nulls; repeated keys are separate rows; an empty
    table gives no rows.  Other columns are not read.
    """
    body = F.col(text)
    rows = docs.select(
        F.col(key).alias("id"),
        (F.coalesce(F.octet_length(body), F.lit(0)) + F.lit(overhead)).cast("long").alias("bytes"),
        F.coalesce(F.regexp_count(body, F.lit(WORD)), F.lit(0)).cast("long").alias("tokens"),
        F.crc32(F.encode(body, "UTF-8")).alias("crc"),
        F.xxhash64(body, F.octet_length(body)).alias("group"),
    ).checkpoint()
    total = rows.agg(F.sum("bytes"), F.greatest(F.sum("tokens"), F.lit(1)), F.count("*")).first()
    sizes = [F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    part = F.greatest(*(F.col(c) * (shards * FINE / (n or 1)) for c, n in zip(SIZES, total, strict=True)))
    # At most 3 * shards * FINE groups pass this filter, so the table may be broadcast.
    large = rows.groupBy("group").agg(*sizes).where(part > 1).select("group", F.ceil(part).cast("int").alias("pieces"))
    rows = rows.join(F.broadcast(large), "group", "left").withColumns({
        "unit": F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(shards * FINE))).otherwise(F.col("group")),
        "piece": F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(-1)).cast("int"),
    })
    units = rows.groupBy("unit", "piece").agg(*sizes).repartition(1)
    placed = units.mapInPandas(lambda parts: _placed(parts, shards), "unit long, piece int, shard int, first long")
    order = W.partitionBy("unit", "piece").orderBy("id", "crc")
    return rows.join(F.broadcast(placed), ["unit", "piece"]).select(
        F.col("id").alias(key), F.col("bytes").alias("size"), F.col("crc").alias("text_crc32"), "shard",
        (F.col("first") + F.row_number().over(order) - 1).alias("slot"))


def _placed(parts, shards: int):
    units = list(parts)
    if units:
        yield place(pd.concat(units, ignore_index=True), shards)
