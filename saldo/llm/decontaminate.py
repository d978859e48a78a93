"""Find documents that hold benchmark items, whole or in another order, by greedy string tiling.

The words of documents and items are hashed; windows of ``TILE`` words found by a
Karp-Rabin hash in both are the seeds.  For each document and item with enough
seeds, the longest common run of words that no tile covers yet becomes a tile,
again and again.  An item leaks if tiles cover enough of its words, wherever they
stand in the document, so reordered passages count as well.

Punctuation and case do not matter: a word is a run of letters and digits.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.words import PUNCTUATION, hash_words, shingles

#: Words of the shortest tile.
TILE = 5
#: Words of benchmark text that each task holds at once; a larger benchmark is searched in slices.
SLICE_WORDS = 5_000_000


def tiles(item: np.ndarray, doc: np.ndarray, at_least: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word arrays: (start in item, start in doc, words), the longest first.

    Common runs that overlap a tile are cut to their free part and tried again.
    """
    if min(len(item), len(doc)) < at_least:
        return []
    mine, theirs = shingles(item, at_least), shingles(doc, at_least)
    order = np.argsort(mine, kind="stable")
    low, high = (np.searchsorted(mine[order], theirs, side) for side in ("left", "right"))
    count = high - low
    j = np.repeat(np.arange(len(theirs)), count)
    i = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(j))]
    by = np.lexsort((i, i - j))
    i, j = i[by], j[by]
    first = np.flatnonzero(np.append(True, (np.diff(i) != 1) | (np.diff(j) != 1))) if len(i) else i
    lengths = np.diff(first, append=len(i)) + at_least - 1
    runs = [(-n, a, b) for n, a, b in zip(lengths.tolist(), i[first].tolist(), j[first].tolist(), strict=True)]
    heapq.heapify(runs)
    free_i, free_j, found = np.ones(len(item), bool), np.ones(len(doc), bool), []
    while runs:
        n, a, b = heapq.heappop(runs)
        free = free_i[a : a - n] & free_j[b : b - n]
        if free.all():
            free_i[a : a - n] = free_j[b : b - n] = False
            found.append((a, b, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.view(np.int8), [0]))))
        for lo, hi in edges.reshape(-1, 2).tolist():
            if hi - lo >= at_least:
                heapq.heappush(runs, (lo - hi, a + lo, b + lo))
    return found


def _leaks(batches: Iterator[pa.RecordBatch], items: list[tuple[int, np.ndarray]], least: float):
    seeds = [shingles(words, TILE) for _, words in items]
    owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
    seeds = np.concatenate(seeds)
    order = np.argsort(seeds, kind="stable")
    seeds, owner = seeds[order], owner[order]
    # A first look at 16 bits of the hash spares most windows the binary search.
    known = np.zeros(1 << 16, bool)
    known[seeds >> np.uint64(48)] = True
    for batch in batches:
        out: list[tuple] = []
        for at, hashes, bounds in hash_words(batch.column(1), PUNCTUATION):
            if len(hashes) < TILE:
                continue
            windows = shingles(hashes, TILE)
            maybe = np.flatnonzero(known[windows >> np.uint64(48)])
            place = np.minimum(np.searchsorted(seeds, windows[maybe]), len(seeds) - 1)
            hits = maybe[seeds[place] == windows[maybe]]
            docs = np.searchsorted(bounds, hits, "right") - 1
            for d in np.unique(docs[hits + TILE <= bounds[docs + 1]]):
                doc = hashes[bounds[d] : bounds[d + 1]]
                own = np.unique(windows[hits[docs == d]])
                low, high = (np.searchsorted(seeds, own, side) for side in ("left", "right"))
                for k in np.unique(np.concatenate([owner[a:b] for a, b in zip(low, high, strict=True)])):
                    item_id, words = items[k]
                    tiled = tiles(words, doc)
                    covered = sum(n for *_, n in tiled)
                    if covered >= least * len(words):
                        out.append((batch.column(0)[at + int(d)].as_py(), item_id, len(words), covered, len(tiled)))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item", "words", "covered", "tiles"])


def _slices(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items' word hashes, SLICE_WORDS words or one item at a time."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / 2 / SLICE_WORDS))
    for part in range(parts):
        held = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().orderBy("item", "text").toArrow()
        items = []
        for column in held.column("text").chunks:
            for _, hashes, bounds in hash_words(column, PUNCTUATION):
                items += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        items = [(k, words) for k, words in zip(held.column("item").to_pylist(), items, strict=True) if len(words) >= TILE]
        if items:
            yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items that the document's text covers to a share of ``least``.

    Returns (key, item, item_words, covered_words, tiles), one row per pair and none
    for clean documents.  Keys are integers.  Items of fewer than ``TILE`` words
    can't be told from chance and are left out, as are null ids and texts of either table; repeated rows
    are found once for each copy of the document.  Each document is read once per slice
    of the benchmark and never shuffled.  The pairs of a slice are stored before the next one is read,
    so only one slice is held at a time.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    schema = "id long, item long, words long, covered long, tiles long"
    found = None
    for items in _slices(benchmark, item, item_text):
        part = texts.mapInArrow(lambda b, items=items: _leaks(b, items, least), schema).checkpoint()
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = texts.sparkSession.createDataFrame([], schema)
    return found.toDF(key, item, "item_words", "covered_words", "tiles")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; rows without a key or text stay."""
    return docs.join(find_leaks(docs, benchmark, least, key, text).select(key).distinct(), key, "left_anti")
