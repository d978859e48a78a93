"""Token ids on disk in one or two bytes each, with the control bytes apart.

Ids are replaced by their rank in the corpus, so that the 256 most frequent ones take
one byte.  As in stream-vbyte coding, a control byte holds the byte lengths of four
ranks and the data bytes follow without gaps in a column of their own; so a table
lookup on the control bytes says where each byte goes, for a whole document at once.

A corpus is a folder with two Parquet tables: ``ranks`` (rank, id) and ``tokens``
(part, id, n, start, control, data), sorted by document id within and across the parts;
``start`` counts the ids before a document in its part.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Byte places that four numbers fill, by control byte: two bits each hold length - 1, the lowest first.
PLACES = np.arange(4) <= ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[:, :, None]
#: Different words that a worker remembers before it forgets those it met only earlier; it holds twice as many at most.
REMEMBERED = 300_000
#: An ASCII letter before ASCII punctuation; an apostrophe may belong to the letters after it.
LETTER_THEN_MARK = r"([A-Za-z])([!-&(-/:-@\[-`{-~])"


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    code = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (code.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4, 4)[PLACES[control]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` numbers back."""
    places = PLACES[np.frombuffer(control, np.uint8)]
    out = np.zeros(places.shape, np.uint8)
    out[places] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:n]


def _folded(texts: pa.Array) -> pa.Array:
    """Small letters for capitals, and a space between a letter and punctuation."""
    return pc.ascii_lower(pc.replace_substring_regex(texts, LETTER_THEN_MARK, r"\1 \2"))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    Holds for tokenizers that drop white space and never join what it divides.  If a tokenizer also
    reads capitals as small letters and never joins letters with punctuation, texts are cut there
    too, which leaves far fewer different words.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark = next((i for i, token in sorted(special.items()) if not token.normalized), None)
        self.between = special[self.mark].content if self.mark is not None else None
        self.special = _folded(pa.array([token.content for token in special.values()], pa.large_string())).to_pylist()
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        parts = [self._letters("abc"), self._ids("."), self._letters("def"), self._ids("!?"), self._letters("xyz")]
        self.plain = self._ids("aBc.dEf!? XYZ") == sum(parts, [])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """The ids of small ASCII letters, which need no normalising or splitting."""
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; a special token between them, which no text can join to its neighbours, saves a call for each."""
        if self.plain:
            self.known.update((w, array("I", self._letters(w)).tobytes()) for w in words if w.isascii() and w.isalpha() and w.islower())
            words = [w for w in words if w not in self.known]
        apart = [w for w in words if self.between is None or self.between in w]
        for word, found in zip(apart, self.tokenizer.encode_batch(apart, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        joined = [w for w in words if w not in self.known]
        for at in range(0, len(joined), 1000):
            part = joined[at : at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([self.between.join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, [0, *(e + 1 for e in ends[:-1])], ends, strict=True))

    def _recall(self, words: list[str]) -> list[bytes]:
        """The ids of different words.  Words that were not met for long are forgotten."""
        if len(self.known) > REMEMBERED:
            self.earlier, self.known = self.known, {}
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn([w for w in new if w not in self.earlier])
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i are ``ids[bounds[i]:bounds[i + 1]]``; null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.plain:
            folded = _folded(texts)
            if not any(pc.any(pc.match_substring(folded, token)).as_py() for token in self.special):
                texts = folded
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = self._recall(coded.dictionary.to_pylist())
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        table = np.frombuffer(b"".join(ids), "<u4")
        at = coded.indices.to_numpy()
        count = lengths[at]
        ends = np.append(0, np.cumsum(count))
        first = np.cumsum(lengths) - lengths
        out = table[np.repeat(first[at] - ends[:-1], count) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return out, ends[offsets - offsets[0]]


def _texts(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Batches of a few MB, cut between rows."""
    for batch in batches:
        rows = max(1, min(len(batch), int(len(batch) * most / max(batch.nbytes, 1))))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One per worker process, so that later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def _encoded(batches, tokenizer_file: str):
    """Ids of whole texts, compressed for the way to the disk and back."""
    squeeze = pa.Codec("zstd", 1)
    for batch in _texts(batches):
        ids, bounds = _encoder(tokenizer_file).encode(batch.column(1))
        out = [squeeze.compress(ids[a:b].astype("<u4").tobytes(), asbytes=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), pa.array(out, pa.binary())], ["id", "n", "ids"])


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    squeeze = pa.Codec("zstd", 1)
    return [np.frombuffer(squeeze.decompress(x, 4 * n, asbytes=True), "<u4")
            for x, n in zip(batch.column("ids").to_pylist(), batch.column("n").to_pylist(), strict=True)]


def _counted(batches):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        new = np.bincount(np.concatenate([np.zeros(0, np.uint32), *_ids(batch)]), minlength=len(counts))
        new[: len(counts)] += counts
        counts = new
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])


def _packed(batches, ranks: np.ndarray, end_id: int):
    before = 0
    for batch in batches:
        coded = [pack(ranks[np.append(ids, np.uint32(end_id))]) for ids in _ids(batch)]
        control, data = zip(*coded, strict=True) if coded else ((), ())
        n = batch.column("n").to_numpy() + 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n), pa.array(before + np.cumsum(n) - n), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
            ["id", "n", "start", "control", "data"])
        before += int(n.sum())


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, into a new folder in ascending order of ``key``.

    ``tokenizer_file`` must be readable at the same path on every executor.  A null
    or empty text has the end id alone.  Rows of equal keys keep no order among each other.
    Texts are encoded once; the ids wait in a checkpoint while they are counted.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    coded = texts.mapInArrow(lambda b: _encoded(b, tokenizer_file), "id long, n long, ids binary").checkpoint()
    counts = coded.select("n", "ids").mapInArrow(_counted, "token long, n long")
    # One row per id of the vocabulary at most.
    order = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").toPandas()["token"].tolist()
    order += [end_id] * (end_id not in order)
    ranks = np.zeros(max(order) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    docs.sparkSession.createDataFrame(list(enumerate(order)), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    coded = coded.repartitionByRange("id").sortWithinPartitions("id")
    coded = coded.mapInArrow(lambda b: _packed(b, ranks, end_id), "id long, n long, start long, control binary, data binary")
    coded.select(F.spark_partition_id().alias("part"), "*").write.parquet(f"{folder}/tokens")


def _unpacked(batches, ids: np.ndarray):
    for batch in batches:
        rows = zip(batch.column("control").to_pylist(), batch.column("data").to_pylist(), batch.column("n").to_pylist(), strict=True)
        out = [ids[unpack(*row)].tobytes() for row in rows]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "id", "n", "start")), pa.array(out, pa.binary())],
                                         ["part", "id", "n", "start", "ids"])


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids): ``ids`` are little-endian 32-bit numbers, ``start`` counts the ids of all documents before."""
    order = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy()
    ids = order.astype("<u4")
    tokens = spark.read.parquet(f"{folder}/tokens")
    # One row per part.
    parts = tokens.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    texts = tokens.mapInArrow(lambda b: _unpacked(b, ids), "part int, id long, n long, start long, ids binary")
    return texts.join(F.broadcast(parts), "part").select(
        F.col("id").alias(key), (F.col("before") + F.col("start")).alias("start"), F.col("n").alias("n_tokens"), "ids")
