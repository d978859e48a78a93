"""Words and word shingles of whole texts as 64-bit hashes, an Arrow column at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEED = np.random.Generator(np.random.PCG64(20180101))
_BYTE_VALUE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters, digits and the bytes of other scripts.
PUNCTUATION = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])

#: Bytes of text that are hashed at once; a longer text is taken alone.
CHUNK_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = inside[heads]
    letters = data[inside]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(starts, append=len(letters))
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    values = _BYTE_VALUE[letters]
    values *= powers[place]
    hashes = mix(np.add.reduceat(values, starts))
    return hashes, np.searchsorted(np.flatnonzero(first), bounds)


def hash_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of each text, with A-Z read as a-z; a null text has no words.

    Yields (index of the first text, hashes, bounds): the words of text i of the
    piece are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1)
        hashes, bounds = _hash(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at], breaks)
        yield at, hashes, bounds
        at = to


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    k = min(size, len(words))
    out = np.full(len(words) - k + 1, np.uint64(k))
    for i in range(k):
        out += words[i : len(words) - k + 1 + i] * _PLACE[i]
    return mix(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values; much faster than np.unique on short arrays."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, hashes, bounds in hash_words(texts):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield distinct(shingles(hashes[a:b], size))
