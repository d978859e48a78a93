"""Mix sources to target weights by pivotal dependent rounding.

A source that is to give r times its words takes every document floor(r) times
and once more with probability r - floor(r).  The extra copies are not drawn
alone: two documents with open probabilities pass words to each other at random,
so that the sum stays as it is, each keeps its expected count, and one of the two
becomes 0 or 1.  Each block of documents ends with one open document at most;
those meet again in the next level of a tree until each source has a single one.
A source so misses its target by less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

WORD = r"[^\x20\x09-\x0D]+"

#: Open documents that one block settles; the tree has log(rows) / log(BLOCK) levels.
BLOCK = 1000
#: Open probabilities this near to 0 or 1 are settled.
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Targets per source: shares by weight, none above ``most`` times the source's size.

    sizes: (source, source_size, rows).  Weights repeat over the sources by code
    point, null last.  What a full source can't take goes to the others by weight.
    One pass over the per-source table settles each further set of full sources.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int") + 1)
    table = sizes.withColumns({"weight": weight, "most": F.col("source_size") * float(most)}).checkpoint()
    total = table.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * rate
        taken, left = table.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not left or (now := (total - (taken or 0.0)) / left) <= rate:
            break
        rate = now
    return table.withColumn("target", F.least("most", F.col("weight") * rate)).drop("most", "weight")


def settle(sizes: list[float], open_: list[float], luck: list[float]) -> list[float]:
    """Pass words between open documents in order until at most one has a probability between 0 and 1."""
    held = -1
    for i, p in enumerate(open_):
        if not NEAR < p < 1 - NEAR:
            open_[i] = float(round(p))
            continue
        if held < 0:
            held = i
            continue
        a, b, q = sizes[held], sizes[i], open_[held]
        up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)  # words to the held one, or from it
        give = up if luck[i] * (up + down) < down else -down
        open_[held], open_[i] = q + give / a, p - give / b
        settled = [k for k in (held, i) if not NEAR < open_[k] < 1 - NEAR]
        for k in settled:
            open_[k] = float(round(open_[k]))
        held = next((k for k in (held, i) if k not in settled), -1)
    return open_


def _settle_blocks(parts):
    """Rows come sorted by (source, block), the longest first, so that a short one stays open; a block may span batches."""
    rest = None
    for part in parts:
        part = part if rest is None else pd.concat([rest, part], ignore_index=True)
        same = (part["place"] == part["place"].iloc[-1]) & (part["block"] == part["block"].iloc[-1])
        rest = part[same]
        if not same.all():
            yield _settled(part[~same])
    if rest is not None:
        yield _settled(rest)


def _settled(part: pd.DataFrame) -> pd.DataFrame:
    part = part.reset_index(drop=True)
    for _, at in part.groupby(["place", "block"], sort=False).indices.items():
        rows = part.iloc[at]
        part.loc[at, "open"] = settle(rows["size"].tolist(), rows["open"].tolist(), rows["luck"].tolist())
    return part


def mix_documents(docs: DataFrame, weights: Sequence[float], most: float = 3, key: str = "doc_id", text: str = "text",
                  source: str = "source", seed: int = 7) -> DataFrame:
    """Say how often the mix takes each document so that the sources' words come near their targets.

    Returns (key, size, source_size, target, copies, taken), one row per row of
    ``docs``.  ``size`` is the number of words, ``taken`` is copies times size.  The
    sources share as many words as there are, by ``weights``; none gives more than
    ``most`` times what it has, and no document is taken more than ``ceil(most)``
    times.  Documents without words (null and empty texts) are taken once.  A null
    source is a source.  Keys order the rounding, so reruns agree if they are unique.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    table = source_targets(sizes, weights, most).withColumn("place", F.xxhash64("source")).checkpoint()
    most_rows = table.agg(F.max("rows")).first()[0] or 0
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    blocks = F.ceil(F.col("rows") / BLOCK)
    state = rows.join(table, rows["source"].eqNullSafe(table["source"])).select(
        "id", "size", "source_size", "target", "place", F.floor(ratio + NEAR).cast("long").alias("copies"),
        F.greatest(ratio - F.floor(ratio + NEAR), F.lit(0.0)).alias("open"),
        F.pmod(F.xxhash64("id", F.lit(seed)), blocks).cast("long").alias("block"))
    done, level = [], 0
    levels = max(1, math.ceil(math.log(max(most_rows / BLOCK, 1), BLOCK)) + 1)
    for level in range(levels):
        luck = (F.pmod(F.xxhash64("id", F.lit(seed + 1 + level)), F.lit(1 << 30)) / float(1 << 30)).alias("luck")
        block = F.lit(0).cast("long") if level == levels - 1 > 0 else F.floor(F.col("block") / (1 if level == 0 else BLOCK))
        state = state.withColumn("block", block).drop("luck").select("*", luck)
        state = state.repartition("place", "block").sortWithinPartitions("place", "block", F.desc("size"), "id")
        state = state.mapInPandas(_settle_blocks, state.schema).checkpoint()
        is_open = F.col("open").between(NEAR, 1 - NEAR)
        done.append(state.where(~is_open))
        state = state.where(is_open)
    out = state.withColumn("open", F.round("open"))
    for part in done:
        out = out.unionAll(part)
    copies = F.col("copies") + F.round("open").cast("long")
    return out.select(F.col("id").alias(key), "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))
