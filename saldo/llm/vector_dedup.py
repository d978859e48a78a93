"""Links between near-equal vectors, found with a pivot-permutation index.

A bounded sample of the vectors serves as pivots.  Each vector is described by its
``NEAREST`` pivots in order, and every pivot has a list of the vectors it describes.
Vectors that share ``SHARED`` pivots are candidates; their cosine is computed in
double precision.  Long lists are cut into blocks that meet two at a time, so a task
holds two blocks at most, and a task reports counts and groups instead of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.components import connected_components

#: Size of the sample of pivots, pivots that describe a vector, and pivots that candidates have in common.
PIVOTS, NEAREST, SHARED = 256, 8, 2
#: Vectors in a block of a pivot's list.
BLOCK = 1024


def _unit(column, dims: int) -> np.ndarray:
    """Vectors as rows of length 1; shorter ones are padded with zeros."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(float)
    size = np.diff(offsets)
    out = np.zeros((len(column), dims))
    out[np.repeat(np.arange(len(size)), size), np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], size)] = values[offsets[0] : offsets[-1]]
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _described(batches, pivots: np.ndarray):
    nearest = min(NEAREST, len(pivots))
    for batch in batches:
        units = _unit(batch.column("vector"), pivots.shape[1])
        order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copies"), pa.array([u.tobytes() for u in units], pa.binary()),
             pa.ListArray.from_arrays(np.arange(0, order.size + 1, nearest, dtype=np.int32), order.ravel())],
            ["id", "copies", "unit", "pivots"])


def _linked(key: tuple, group: pa.Table, pivots: int, least: float) -> pa.Table:
    pivot, one, two = (k.as_py() for k in key)
    ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
    units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
    described = np.array(group.column("pivots").to_pylist())
    marks = np.zeros((len(ids), pivots), np.float32)
    marks[np.arange(len(ids))[:, None], described] = 1
    # Of all lists that hold both vectors, that of the first pivot counts the pair.
    linked = (marks @ marks.T >= min(SHARED, described.shape[1])) & (marks[:, :pivot] @ marks[:, :pivot].T == 0)
    linked &= units @ units.T >= least
    np.fill_diagonal(linked, False)
    if one != two:
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    label, before = ids, None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return pa.table({"id": ids, "links": linked @ copies, "to": label})


def link_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Count each vector's links to vectors with a cosine of ``least`` or more, and group what is linked.

    Returns one row per row of ``vectors``: (key, n_links, component_id, kept).
    Equal vectors are collapsed first and count as links of each other.  Vectors that
    are null, empty or zero, or that hold a null, NaN or infinite component, have no links.
    Vectors of other lengths compare as if padded with zeros.  Other columns are not read.
    """
    raw = F.col(vector).cast("array<double>")
    sound = F.forall(raw, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(raw, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.when(sound, raw).alias("vector"))
    single = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    dims = single.agg(F.max(F.size("vector"))).first()[0]
    if dims is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = single.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(PIVOTS).toArrow()
    pivots = _unit(sample.column("vector").combine_chunks(), dims)
    index = single.mapInArrow(lambda b: _described(b, pivots), "id long, copies long, unit binary, pivots array<int>").checkpoint()
    lists = index.select("*", F.explode("pivots").alias("pivot"))
    # One row per pivot.
    blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    lists = lists.join(F.broadcast(blocks), "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    lists = lists.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    lists = lists.select("pivot", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "copies", "unit", "pivots")
    n = len(pivots)
    found = lists.groupBy("pivot", "one", "two").applyInArrow(lambda k, t: _linked(k, t, n, least), "id long, links long, to long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "to")).toDF("id", "component")
    single = single.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(single, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))
