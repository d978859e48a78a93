"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Anchors search the vectors in blocks, by coordinate pruning (after Teflioudi et al., "LEMP:
Fast Retrieval of Large Entries in a Matrix Product", 2015).  A block holds vectors of
similar length and a sorted list of every coordinate.  A score that an anchor still needs
gives the least cosine it can have in the block, and so a range of values for each
coordinate; the lists' ranges for the anchor's largest coordinates are intersected, and only the
vectors that are left are scored.  A first look at a bounded sample says what score is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from saldo.operators.broadcast import bounded_broadcast

#: Numbers in a block's vectors, coordinates that an anchor looks at, and vectors in the first sample.
BLOCK_NUMBERS, FOCUS, SAMPLE = 1 << 19, 4, 2048
#: Allowance for rounding in bounds.
SLACK = 1e-9


class Range(NamedTuple):
    """Scores from ``low`` to ``high``, of which the best are wanted."""

    of: int
    low: float
    high: float


class Block:
    """Vectors with their sorted coordinates; a list is sorted when it is first used."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, anchor: np.ndarray, need: float) -> np.ndarray:
        """Places of all vectors whose product with the anchor may reach ``need``."""
        everything = np.arange(len(self.ids))
        length = np.linalg.norm(anchor)
        if need <= 0:
            return everything
        cosine = need / max(length * self.longest, 1e-300) - SLACK
        if cosine > 1:
            return everything[:0]
        unit, width = anchor / length, np.sqrt(1 - cosine**2)
        hits, looked = np.zeros(len(self.ids), np.int8), 0
        for k in np.argsort(-np.abs(unit), kind="stable")[:FOCUS]:
            u = unit[k]
            rest = width * np.sqrt(max(1 - u**2, 0))
            low = -1 if cosine < -u else u * cosine - rest
            high = 1 if cosine < u else u * cosine + rest
            if k not in self.lists:
                order = np.argsort(self.units[:, k], kind="stable")
                self.lists[k] = order, self.units[order, k]
            order, values = self.lists[k]
            a, b = np.searchsorted(values, low - SLACK), np.searchsorted(values, high + SLACK, "right")
            if b - a < len(order):
                hits[order[a:b]] += 1
                looked += 1
        return np.flatnonzero(hits == looked)

    def best(self, id: int, label: int, anchor: np.ndarray, same: bool, ranges: list[Range], most: int) -> list[tuple[int, int, float]]:
        """(range, vector, score) of the ``most`` highest scores in each range, among vectors of the same or of other labels."""
        found = self.candidates(anchor, min((r.low for r in ranges), default=np.inf))
        found = found[((self.labels[found] == label) == same) & (self.ids[found] != id)]
        scores, ids, out = self.vectors[found] @ anchor, self.ids[found], []
        for r in ranges:
            inside = np.flatnonzero((scores >= r.low) & (scores <= r.high))
            if len(inside) > most:  # ties with the last one stay for now
                inside = inside[scores[inside] >= np.partition(scores[inside], -most)[-most]]
            first = inside[np.lexsort((ids[inside], -scores[inside]))[:most]]
            out += [(r.of, int(ids[i]), float(scores[i])) for i in first]
        return out


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), dims))
    size = np.diff(column.offsets.to_numpy())
    out[np.arange(dims) < size[:, None]] = column.flatten().to_numpy()
    return out


def _block(rows: pa.Table, dims: int) -> Block:
    return Block(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), dims))


def _ranges(of: list, low: list, high: list) -> list[Range]:
    return [Range(*r) for r in zip(of, low, high, strict=True)]


def _raised(sample: Block, same: bool, most: int, dims: int):
    """Raise the low end of each anchor's ranges to the score that enough vectors of a sample reach."""
    def run(batches):
        for batch in batches:
            lows, vectors = [], _matrix(batch.column("vector"), dims)
            rows = zip(*(batch.column(c).to_pylist() for c in ("id", "label", "of", "low", "high")), vectors, strict=True)
            for id, label, of, low, high, vector in rows:
                found: dict[int, list[float]] = {}
                for r, _, score in sample.best(id, label, vector, same, _ranges(of, low, high), most):
                    found.setdefault(r, []).append(score)
                lows.append([max(a, min(found[r])) if len(found.get(r, ())) == most else a for r, a in zip(of, low, strict=True)])
            yield batch.set_column(batch.schema.names.index("low"), "low", pa.array(lows, pa.list_(pa.float64())))
    return run


def _searched(same: bool, most: int, dims: int):
    def run(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block, vectors, out = _block(rows, dims), _matrix(anchors.column("vector"), dims), []
        if rows.num_rows:
            for *who, of, low, high, vector in zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "of", "low", "high")), vectors, strict=True):
                out += [(who[0], *x) for x in block.best(*who, vector, same, _ranges(of, low, high), most)]
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table({"anchor": pa.array(columns[0], pa.int64()), "of": pa.array(columns[1], pa.int64()),
                         "found": pa.array(columns[2], pa.int64()), "score": pa.array(columns[3], pa.float64())})
    return run


def _search(vectors: DataFrame, anchors: DataFrame, same: bool, most: int, dims: int) -> DataFrame:
    """(anchor, of, found, score, rank): the ``most`` best vectors for each range of each anchor; equal scores go by id.

    ``vectors`` has (id, label, vector, length); ``anchors`` has the arrays of, low and high besides.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vector").toArrow()
    anchors = anchors.mapInArrow(_raised(_block(sample, dims), same, most, dims), anchors.schema).checkpoint()
    size = max(1, BLOCK_NUMBERS // dims)
    teams = -(-anchors.count() // size)
    # Where labels must be the same, a block has one label. Lengths in a block differ by a fifth at most.
    pile = F.col("label") if same else F.lit(0).cast("long")
    rows = vectors.select("*", pile.alias("pile"), F.coalesce(F.floor(4 * F.log2("length")), F.lit(-(2**31))).alias("bucket"))
    buckets = rows.groupBy("pile", "bucket").agg(F.ceil(F.count("*") / size).alias("parts"), F.max("length").alias("longest"))
    buckets = buckets.checkpoint()
    rows = rows.join(bounded_broadcast(buckets.drop("longest")), ["pile", "bucket"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(max(teams - 1, 0)))))
    blocks = buckets.select("pile", "bucket", "longest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    sides = anchors.withColumn("team", F.pmod(F.xxhash64("id"), F.lit(max(teams, 1))).cast("int"))
    # Anchors skip blocks of vectors that are too short for the score they need.
    reach = F.col("longest") * F.col("length") * (1 + SLACK) >= F.array_min("low")
    sides = sides.join(bounded_broadcast(blocks), (F.col("label") == F.col("pile")) & reach if same else reach)
    where = ["pile", "bucket", "part", "team"]
    pairs = sides.select(*where, "id", "label", "vector", "of", "low", "high").groupBy(*where).cogroup(
        rows.select(*where, "id", "label", "vector").groupBy(*where))
    found = pairs.applyInArrow(_searched(same, most, dims), "anchor long, of long, found long, score double")
    best = W.partitionBy("anchor", "of").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best vectors of the same label, the best vectors of other labels that come close.

    ``anchors`` says which rows are anchors.  Scores are inner products of vectors whose components
    are multiplied by ``scale`` and rounded down; they are exact below 2**53.  An anchor's positives are
    the ``positives`` highest-scoring vectors of its label; negatives score at least ``least`` percent of the
    positive's score and no more than it.  Equal scores go by id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Rows with a null
    id, label or vector, or with a null, NaN or infinite component, take no part; of rows that share an id,
    the one of the least label and vector does.  Vectors of other lengths compare as if padded with
    zeros.  Other columns are not read.
    """
    raw = F.col(vector).cast("array<double>")
    sound = F.forall(raw, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(sound & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), raw.alias("vector"), anchors.alias("anchor")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint()
    dims = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def scaled(batches):
        for batch in batches:
            whole = np.floor(_matrix(batch.column("vector"), dims) * scale)
            flat = pa.ListArray.from_arrays(np.arange(0, whole.size + 1, dims, dtype=np.int32), whole.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("anchor"), flat, pa.array(np.linalg.norm(whole, axis=1))],
                                             ["id", "label", "anchor", "vector", "length"])

    rows = rows.mapInArrow(scaled, "id long, label long, anchor boolean, vector array<double>, length double").checkpoint()
    chosen, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    everything = F.array(F.lit(0).cast("long")).alias("of"), F.array(F.lit(-float("inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high")
    near = _search(rows, chosen.select("*", *everything), True, positives, dims).checkpoint()
    # A range per positive; a score times a whole number is exact, so its least score is that product's hundredth, rounded up.
    lists = near.where("score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(F.col("found").alias("of"), F.col("score").alias("high")))).alias("near"))
    lists = lists.select(F.col("anchor").alias("id"), F.col("near.of").alias("of"), F.transform("near.high", lambda s: F.ceil(s * least / 100).cast("double")).alias("low"),
                         F.col("near.high").alias("high"))
    far = _search(rows, chosen.join(lists, "id"), False, negatives, dims)
    scores = near.select("anchor", F.col("found").alias("of"), F.col("score").cast("long").alias("positive_score"))
    return far.join(scores, ["anchor", "of"]).select(
        F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").cast("long").alias("negative_score"))
