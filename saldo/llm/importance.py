"""Draw the documents that look most like a target collection.

Words and word pairs fall into buckets by their CRC-32.  An array holds, per bucket, how much
more frequent it is in the target texts than in the documents; a document's weight is the
mean over its features.  Adding Gumbel noise to the weights and taking the highest sums draws
without replacement in proportion to the weights' exponentials (after Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023).  The sums are ranked by a
distributed radix sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.radix import with_place
from saldo.llm.words import CHUNK_BYTES

#: Buckets of features.
BUCKETS = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words: ASCII digits and letters, and all other scripts.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Step table of the reflected CRC-32 with polynomial 0xEDB88320.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1).astype(np.uint32)
#: Bytes of a word that are hashed beside those of other words; the rest of a longer one follows alone.
_BESIDE = 64


def _feed(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Carry CRC-32 states on over one word each."""
    order = np.argsort(-lengths, kind="stable")
    state, starts, lengths = state[order], starts[order], lengths[order]
    longer = np.searchsorted(-lengths, -np.arange(min(_BESIDE, lengths.max(initial=0))), "left")
    for at, n in enumerate(longer):
        state[:n] = _CRC[(state[:n] ^ data[starts[:n] + at]) & 0xFF] ^ state[:n] >> 8
    for i in range(np.searchsorted(-lengths, -_BESIDE, "left")):
        state[i] = ~np.uint32(zlib.crc32(data[starts[i] + _BESIDE : starts[i] + lengths[i]], int(~state[i])))
    out = np.empty_like(state)
    out[order] = state
    return out


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of a few MB as (buckets of words, buckets of each word with its next, bounds of the texts).

    The last word of a text has no next one; its pair is numbered ``BUCKETS``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1)
        data, bounds = _LOWER[everything[ends[at] : ends[to]]], ends[at : to + 1] - ends[at]
        inside = np.append(_IN_WORD[data], False)
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.append(False, inside[:-1])
        starts, stops = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
        words = np.searchsorted(starts, bounds)
        lengths = stops - starts
        one = _feed(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, lengths)
        two = _feed(_CRC[(one[:-1] ^ 0x20) & 0xFF] ^ one[:-1] >> 8, data, starts[1:], lengths[1:])
        pairs = np.append(~two % BUCKETS, BUCKETS)[: len(one)]
        pairs[words[1:][np.diff(words) > 0] - 1] = BUCKETS
        yield ~one % BUCKETS, pairs, words
        at = to


def _counted(batches):
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for words, pairs, _ in _features(batch.column(0)):
            counts += np.bincount(words, minlength=BUCKETS + 1) + np.bincount(pairs, minlength=BUCKETS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[:-1])], ["bucket", "n"])


def count_features(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""
    tasks = texts.select(text).mapInArrow(_counted, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in tasks.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that in the source, with one added to each count."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weighed(batches, gain: np.ndarray):
    gain = np.append(gain, 0)
    for batch in batches:
        words, sums = [], []
        for one, two, bounds in _features(batch.column(1)):
            total = np.append(0, np.cumsum(gain[one] + gain[two]))
            words.append(np.diff(bounds))
            sums.append(np.diff(total[bounds]))
        n = np.concatenate([np.zeros(0, np.int64), *words])
        features = np.maximum(2 * n - 1, 0)
        weight = np.concatenate([np.zeros(0, np.int64), *sums]) // np.maximum(features, 1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(features), pa.array(weight)], ["id", "words", "n_features", "weight"])


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, fewest_words: int = 20, seed: int = 7,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``fewest_words`` words or more, preferring those that resemble ``target``.

    Returns one row per row of ``docs``: (key, n_features, weight, score, rank); ``rank`` counts the
    drawn documents from 1, by falling score and rising key, and is null for the others.  The noise
    depends on the seed and the key alone, so a second run draws the same.  A null key ranks
    after others of its score; rows of one key and score follow each other in any order.  Null
    and empty texts have no features, weigh 0 and are not drawn.  Other columns are not read.
    """
    gain = gains(count_features(docs, text), count_features(target, text))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.mapInArrow(lambda b: _weighed(b, gain), "id long, words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).checkpoint()
    long_enough = F.col("words") >= fewest_words
    keys = {"falling": -F.col("score"), "unnamed": F.col("id").isNull().cast("long"), "name": F.coalesce("id", F.lit(0))}
    able = rows.where(long_enough).withColumns(keys)
    drawn = able.count() * percent // 100
    ranked = with_place(able, list(keys), "place").withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    columns = [F.col("id").alias(key), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rows.where(~long_enough).withColumn("rank", F.lit(None).cast("long")).select(columns))
