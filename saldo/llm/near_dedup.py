"""Near-duplicate documents by a MinHash LSH forest.

Every text becomes the set of its word shingles.  Texts with equal sets are
collapsed first.  The signature of each set is then sorted in several orders,
each starting at another place of the signature.  Texts that agree on the first
``DEPTH`` values of an order form a region and are compared by signature with the
``REACH`` texts before them.  In a crowded region these are the texts with the
longest common prefix, so the depth at which texts meet adapts to the region.
An order is cut into tasks by size, also within a region.
Candidates are confirmed on their full shingle sets, and links are joined to groups.

Texts of regions with more than ``REACH`` texts, or cut between tasks, also meet by their rarest shingles: two
sets can only be similar enough if they share one of those (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008).  This finds all links between
the groups so far, however large a family of texts from one template is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.components import connected_components
from saldo.llm.words import distinct, hash_words, shingle_sets, shingles
from saldo.session import shuffles_freed

#: Orders of the forest and values on which texts must agree in one of them.  A pair
#: of similarity 0.8 is missed by all orders with probability (1 - 0.8 ** 3) ** 16 = 1e-5.
ORDERS, DEPTH = 16, 3
VALUES = ORDERS * DEPTH
#: Texts before a text in its region that it is compared with.
REACH = 512
#: Partners of a text in an order up to which all are confirmed one by one.  Of more, those of the
#: smallest ids and the likeliest one are, which joins a crowd of copies at a few hubs.  The
#: texts of a crowd then meet again with their full sets, to find links between its groups.
PARTNERS, HUBS = 8, 2
#: Texts that tell which shingles are common, and shingles kept of them.  They only order the shingles: any order finds all links.
SAMPLE, COMMON = 50_000, 1 << 20
#: Texts with the same rare shingle that one key of the join holds.
HOLDERS = 1024

_FACTORS = np.random.Generator(np.random.PCG64(80)).integers(1, 2**31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(found: np.ndarray) -> bytes:
    """16 bits of each of the smallest hashes under ``VALUES`` hash functions."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, np.uint32(2**32 - 1))
    for at in range(0, len(short), 4096):
        np.minimum(least, (_FACTORS * short[at : at + 4096]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").tobytes()


def _features(batches, size: int):
    for batch in batches:
        n, one, two, signs = [], [], [], []
        for _, hashes, bounds in hash_words(batch.column(1)):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                found = distinct(shingles(hashes[a:b], size))
                n.append(len(found))
                one.append(int(found.sum().astype(np.int64)))
                two.append(int((found * (found | np.uint64(1)) >> np.uint64(7)).sum().astype(np.int64)))
                signs.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
             pa.array(signs, pa.binary())], ["id", "n", "one", "two", "sign"])


def _windows(batches, columns: tuple[str, ...]):
    """Slices of a region: the columns, the index of the first text that is new to the window, and whether some meet others elsewhere.

    Rows come sorted by (region, rolled signature).  Each text is new once and sees the ``REACH`` texts
    before it and those after it in its slice.  Texts have others elsewhere if their region is larger than that,
    or is the first or last one here, which may go on in another task.  Each such text is in a slice marked so.
    """
    held = border = None
    for batch in batches:
        if not len(batch):
            continue
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("region", *columns)]
        new = 0 if held is None else len(held[0])
        rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows, strict=True)]
        region = rows[0]
        border = region[0] if border is None else border
        starts = np.append(np.flatnonzero(np.append(True, region[1:] != region[:-1])), len(region))
        for lo, hi in zip(starts[:-1], starts[1:], strict=True):
            at = max(lo, new)
            first = region[lo] == border
            while at < hi and (first or hi - lo > 1):
                back = max(lo, at - REACH)
                to = min(hi, lo + REACH if at < lo + REACH else at + REACH)
                yield [x[back:to] for x in rows[1:]], at - back, first or at - back == REACH
                at = to
        keep = max(starts[-2], len(region) - REACH)
        held = [x[keep:] for x in rows]
    if held is not None:
        yield held[1:], len(held[0]), True


def _batched(pairs, most: int = 100_000):
    """(a, b) arrays as record batches."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held, strict=True)], ["a", "b"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held, strict=True)], ["a", "b"])


def _candidates(batches, least: float):
    """Pairs of ids whose signatures are alike; of a crowd some pairs.

    Each text of a crowd, or that has others of its region outside the window, comes with itself, too.
    """
    # An estimate this low comes from a pair over the limit with a probability of about 1e-5.
    enough = VALUES * (least - 4.3 * (least * (1 - least) / VALUES) ** 0.5)
    for (ids, n, signs), new, elsewhere in _windows(batches, ("id", "n", "sign")):
        if elsewhere:
            yield ids, ids
        signs = np.frombuffer(b"".join(signs), ">u2").reshape(-1, VALUES)
        alike = np.zeros((len(signs) - new, len(signs)), np.int16)
        for v in range(VALUES):
            alike += signs[new:, v, None] == signs[None, :, v]
        alike[(np.minimum(n[new:, None], n) < least * np.maximum(n[new:, None], n)) | (alike < enough)] = 0
        alike[np.arange(len(alike)), np.arange(new, len(signs))] = 0
        many = np.flatnonzero(np.count_nonzero(alike, axis=1) > PARTNERS)
        if len(many):
            some = alike[many]
            crowd = np.union1d(ids[new:][many], ids[some.any(axis=0)])
            first = np.where(some > 0, ids, np.iinfo(np.int64).max).argsort(axis=1, kind="stable")[:, :HUBS]
            alike[many] = 0
            alike[many[:, None], np.append(first, some.argmax(axis=1)[:, None], axis=1)] = 1
            yield crowd, crowd
        i, j = np.nonzero(alike)
        yield ids[new:][i], ids[j]


def _shared(sets: list[np.ndarray], new: int, columns: int = 1 << 14) -> np.ndarray:
    """Sizes of the intersections of the sets from index ``new`` on with all."""
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.cumsum(count > 1) - 1)[place][(common := (count > 1)[place])]
    owner, out = owner[common], np.zeros((len(sets) - new, len(sets)), np.float64)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        lo, hi = np.searchsorted(place, (at, at + columns))
        marks = np.zeros((len(sets), columns), np.float32)
        marks[owner[lo:hi], place[lo:hi] - at] = 1
        out += marks[new:] @ marks.T
    return out


def _crowd_links(batches, least: int):
    """Confirmed links between different groups, one for each text and other group."""
    for (ids, groups, sets), new, _ in _windows(batches, ("id", "group", "shingles")):
        if new == len(ids) or (groups == groups[0]).all():
            continue
        sets = [np.frombuffer(s, np.uint64) for s in sets]
        size, shared = np.array([len(s) for s in sets]), _shared(sets, new)
        linked = 100 * shared >= least * (size[new:, None] + size - shared)
        i, j = np.nonzero(linked & (groups[new:, None] != groups))
        _, one = np.unique(np.stack([i, groups[j]]), axis=1, return_index=True)
        yield ids[new:][i[one]], ids[j[one]]


def _sets(batches, size: int):
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.large_binary())], ["id", "shingles"])


def _confirmed(batches, least: int):
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= least * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, bodies: DataFrame, least: int) -> DataFrame:
    both = pairs.join(bodies.toDF("a", "x"), "a").join(bodies.toDF("b", "y"), "b")
    return both.mapInArrow(lambda b: _confirmed(b, least), "a long, b long").checkpoint()


def _tokens(batches):
    for batch in batches:
        for column in batch.column("shingles"):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(column.as_buffer(), np.int64))], ["token"])


def _rarest(batches, least: int, common: np.ndarray, often: np.ndarray):
    """The rarest shingles of each set, of which it shares one with every set that is similar enough."""
    for batch in batches:
        tokens = []
        for column in batch.column("shingles"):
            found = np.frombuffer(column.as_buffer(), np.int64)
            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
            order = np.lexsort((found, np.where(common[at] == found, often[at], 0)))
            tokens.append(found[order[: len(found) + 1 + -least * len(found) // 100]])
        size = np.array([len(s.as_buffer()) // 8 for s in batch.column("shingles")], np.int64)
        lengths = [len(t) for t in tokens]
        row = np.repeat(np.arange(len(tokens)), lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *tokens])), batch.column("id").take(pa.array(row)), batch.column("group").take(pa.array(row)),
             pa.array(size[row]), pa.array(np.concatenate([np.zeros(0, np.int64), *map(np.arange, lengths)]))], ["token", "id", "group", "n", "place"])


def _rare_pairs(texts: DataFrame, least: int) -> DataFrame:
    """All pairs of texts (id, group, shingles) of different groups that may be similar enough."""
    every = max(1, texts.count() // SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("shingles").mapInArrow(_tokens, "token long")
    known = sample.groupBy("token").count().where("count > 1").orderBy(F.desc("count"), "token").limit(COMMON).toArrow().sort_by("token")
    common, often = (np.append(known.column(c).to_numpy(), last) for c, last in (("token", np.iinfo(np.int64).max), ("count", 0)))
    tokens = texts.mapInArrow(lambda b: _rarest(b, least, common, often), "token long, id long, group long, n long, place long")
    shared = tokens.groupBy("token").agg(F.ceil(F.count("*") / HOLDERS).alias("parts"), F.min("group").alias("low"), F.max("group").alias("high"))
    tokens = tokens.join(shared.where("low < high").select("token", "parts"), "token").checkpoint()
    # The texts of a common token are dealt out to parts, and each part meets all of them.
    one = tokens.select("token", F.pmod(F.xxhash64("id"), "parts").alias("part"), *(F.col(c).alias(f"{c}_a") for c in ("id", "group", "n", "place")))
    two = tokens.select("token", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                        *(F.col(c).alias(f"{c}_b") for c in ("id", "group", "n", "place")))
    # Both sets need so many shingles from the first shared one on.
    need = F.ceil((F.col("n_a") + F.col("n_b")) * least / (100 + least))
    near = (F.col("place_a") + need <= F.col("n_a")) & (F.col("place_b") + need <= F.col("n_b"))
    pairs = one.join(two, ["token", "part"]).where((F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b")) & near)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _forest(sets: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """Each set once per order, sorted by its signature as the order reads it, with the columns of ``more``."""
    step = 2 * DEPTH
    turned = F.concat(F.expr(f"substring(sign, o * {step} + 1)"), F.expr(f"substring(sign, 1, o * {step})"))
    trees = sets.select(F.col("first").alias("id"), "n", "sign", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("o"))
    trees = trees.select("id", "n", "sign", turned.alias("turned"), F.xxhash64("o", F.substring(turned, 1, step)).alias("region"))
    if more is not None:
        trees = trees.drop("n", "sign").join(more, "id")
    return trees.repartitionByRange("region", "turned", "id").sortWithinPartitions("region", "turned", "id").drop("turned")


def _grouped(bodies: DataFrame, groups: DataFrame) -> DataFrame:
    return bodies.join(groups.toDF("id", "group"), "id", "left").select("id", "shingles", F.coalesce("group", "id").alias("group"))


def near_duplicates(docs: DataFrame, size: int = 5, least: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``least`` percent or more.

    Returns one row per row of ``docs``: (key, n_shingles, component_id, kept).
    ``component_id`` is the smallest key reachable by links, ``kept`` marks its
    document.  Words end at white space, A-Z count as a-z.  A text with fewer than
    ``size`` words has one shingle, all its words; null texts and texts without words
    have none and stay alone.  Other columns are not read.

    Rows with the same key are documents of their own, and all of them are kept if their key is the smallest of
    their group.  Rows without a key are kept only in groups without any key; ``component_id`` is null there.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    repeated = texts.groupBy("id").count().where("id is null or count > 1").select(F.col("id").alias("name")).checkpoint()
    if repeated.isEmpty():
        return _groups(texts, size, least).toDF(key, "n_shingles", "component_id", "kept")
    # Rows without a key of their own are stored with numbers above all keys.
    above = (texts.agg(F.max("id")).first()[0] or 0) + 1
    same = F.col("id").eqNullSafe(F.col("name"))
    numbered = texts.join(repeated, same, "left_semi").select((F.monotonically_increasing_id() + above).alias("id"), F.col("id").alias("name"), "text").checkpoint()
    found = _groups(texts.join(repeated, same, "left_anti").unionAll(numbered.select("id", "text")), size, least).drop("kept")
    found = found.join(numbered.select("id", "name"), "id", "left").withColumn("name", F.when(F.col("id") < above, F.col("id")).otherwise(F.col("name"))).checkpoint()
    # Groups that such a row may give a smaller key.
    low = found.where(F.col("id") >= above).groupBy("component_id").agg(F.min("name").alias("low"))
    least_key = F.least(F.when(F.col("component_id") < above, F.col("component_id")), "low")
    return found.join(low, "component_id", "left").select(
        F.col("name").alias(key), "n_shingles", least_key.alias("component_id"), least_key.eqNullSafe(F.col("name")).alias("kept"))


def _groups(texts: DataFrame, size: int, least: int) -> DataFrame:
    """(id, n_shingles, component_id, kept) of texts (id, text) with unique ids."""
    with shuffles_freed(texts.sparkSession):
        seen = texts.mapInArrow(lambda b: _features(b, size), "id long, n long, one long, two long, sign binary").checkpoint()
        full = seen.where("n > 0")
        sets = full.groupBy("n", "one", "two").agg(F.min("id").alias("first"), F.first("sign").alias("sign")).checkpoint()
        trees = _forest(sets)
        pairs = trees.mapInArrow(lambda b: _batched(_candidates(b, least / 100)), "a long, b long")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        bodies = texts.join(wanted, "id", "left_semi").mapInArrow(lambda b: _sets(b, size), "id long, shingles binary").checkpoint()
        links = _confirm(pairs.where("a != b"), bodies, least)
        groups = connected_components(links)
        crowd = pairs.where("a = b").select(F.col("a").alias("first"))
        trees = _forest(sets.join(crowd, "first"), _grouped(bodies, groups))
        links = links.unionAll(trees.mapInArrow(lambda b: _batched(_crowd_links(b, least)), "a long, b long").checkpoint())
        crowded = _grouped(bodies.join(crowd.toDF("id"), "id", "left_semi"), connected_components(links)).checkpoint()
        links = links.unionAll(_confirm(_rare_pairs(crowded, least), bodies, least))
        groups = connected_components(links).toDF("first", "group")
    of = sets.join(groups, "first", "left").select("n", "one", "two", F.coalesce("group", "first").alias("group"))
    component = F.coalesce("group", "id")
    return seen.join(of, ["n", "one", "two"], "left").select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))
