"""Vectorised word splitting and fingerprints over batches of texts.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. The
functions here work on whole Arrow batches with numpy, so no Python object is
made per word. They are helpers for code that runs inside Spark tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers of the mixing steps (from the public murmur and splitmix finalisers).
_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 64

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x *= _MIX_A
    x ^= x >> np.uint64(29)
    x *= _MIX_B
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """The words of several texts: bytes ``data[start:end]`` each, and the first word of each text.

    ``first`` has one more entry than there are texts; text ``i`` owns words
    ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of every word's bytes."""
        return hash_spans(self.data, self.start, self.end)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``most_bytes`` text, so memory stays bounded."""
    sizes = np.diff(buffers(batch.column(column))[0])
    total = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return at - at[0], raw[at[0]: at[-1]]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; ``lower`` turns A-Z into a-z first."""
    offsets, data = buffers(texts)
    return find_words(_LOWER[data] if lower else data, offsets)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of texts given as bytes and text boundaries; boundaries also end a word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)  # a text ends here, and with it any word
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside[:-1] & (cut[:-1] | ~before[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut[1:] | ~inside[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of byte spans, eight bytes at a time over all spans at once."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    size = end - start
    out = mix(size.astype(np.uint64) * _STEP ^ (lanes[start] & _KEEP[np.minimum(size, 8)]))
    left = np.flatnonzero((size > 8) & (size <= _LONG_WORD))
    at = 8
    while len(left):
        rest = size[left] - at
        out[left] = mix((out[left] + _STEP) ^ (lanes[start[left] + at] & _KEEP[np.minimum(rest, 8)]))
        left = left[rest > 8]
        at += 8
    for i in np.flatnonzero(size > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i]: end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def hash_windows(words: np.ndarray, length: int, multiplier: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A rolling fingerprint of each run of ``length`` consecutive word fingerprints.

    Runs are built by doubling (1, 2, 4, ... words), so the cost per word
    grows with the logarithm of ``length``. Entry ``i`` covers words ``i`` to
    ``i + length``; callers drop runs that cross from one text into the next.
    """
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    power, done, total = words, 0, None
    size, factor = 1, multiplier
    while True:
        if length & size:
            part = power[done: done + len(words) - length + 1]
            total = part if total is None else total * np.uint64(factor) + part
            done += size
        if size * 2 > length:
            return mix(total + np.uint64(length))
        power = power[:-size] * np.uint64(factor) + power[size:]
        factor = factor * factor % 2**64
        size *= 2


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within one text."""
    n = max(0, len(words.start) - length + 1)
    owner = words.text_of()
    return owner[:n] == owner[length - 1: length - 1 + n]


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of several spans, one after another; built in parts, as the index is larger than the bytes."""
    size = end - start
    place = np.concatenate(([0], np.cumsum(size)))
    out, at = np.empty(place[-1], dtype=np.uint8), 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(place, place[at] + 250_000, side="right")) - 1)
        shift = np.repeat(start[at:to] - place[at:to], size[at:to])
        shift += np.arange(place[at], place[to])
        out[place[at]: place[to]] = data[shift]
        at = to
    return out


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last index of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8)))
    return edge[::2], edge[1::2]
