"""Elias-Fano coding of increasing integers, searched for many values at once."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class Increasing:
    """Strictly or weakly increasing integers in about ``2 + log2(range / count)`` bits each.

    The low ``bits`` of each value are packed side by side. The high parts are
    runs of ones (one per value) closed by a zero per high part. All methods
    take and return numpy arrays, so a search costs a few vector operations.
    """

    def __init__(self, arrays: dict[str, np.ndarray], prefix: str) -> None:
        self.count, self.bits = (int(x) for x in arrays[prefix + "shape"])
        self.low, self.high, self.ones = (arrays[prefix + x] for x in ("low", "high", "ones"))
        self.lanes = np.ndarray(len(self.low) - 7, dtype="<u8", buffer=self.low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray, prefix: str) -> dict[str, np.ndarray]:
        """The arrays that represent ``values``, under names that begin with ``prefix``."""
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        bits = min(56, max(0, (top // max(1, len(values))).bit_length() - 1))
        low = [np.zeros(0, dtype=np.uint8)]
        for at in range(0, len(values), 65_536):  # whole bytes, as 65,536 is a multiple of 8
            some = values[at: at + 65_536]
            rows = some[:, None] >> np.arange(bits, dtype=np.uint64) & _ONE
            low.append(np.packbits(rows.astype(np.uint8).ravel(), bitorder="little"))
        high = (values >> np.uint64(bits)).astype(np.int64)
        marks = np.zeros((len(values) + (top >> bits) + 64) // 64 * 64 + 64, dtype=np.uint8)
        marks[high + np.arange(len(values))] = 1
        words = np.packbits(marks, bitorder="little").view("<u8")
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        return {prefix + "shape": np.array([len(values), bits]), prefix + "low": np.concatenate((*low, np.zeros(16, np.uint8))),
                prefix + "high": words, prefix + "ones": ones}

    def _select(self, rank: np.ndarray, one: bool) -> np.ndarray:
        """Bit position of the ``rank``-th (from 0) one or zero of the high part."""
        before = self.ones if one else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, rank, side="right") - 1
        word = np.minimum(word, len(self.high) - 1)
        left = (rank - before[word]).astype(np.uint64)
        bits = self.high[word] if one else ~self.high[word]
        place = np.zeros(len(rank), dtype=np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            size = np.uint64(width)
            inside = np.bitwise_count(bits >> place & ((_ONE << size) - _ONE)).astype(np.uint64)
            skip = left >= inside
            left -= np.where(skip, inside, np.uint64(0))
            place += np.where(skip, size, np.uint64(0))
        return word * 64 + place.astype(np.int64)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.bits
        return self.lanes[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.bits) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        return (self._select(at, True) - at).astype(np.uint64) << np.uint64(self.bits) | self._low(at)

    def successor(self, values: np.ndarray, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """The place of the first value not below each of ``values``, within ``begin`` to ``end``."""
        high = np.minimum(values >> np.uint64(self.bits), np.uint64(2**62)).astype(np.int64)
        zeros = len(self.high) * 64 - int(self.ones[-1])
        beyond = high >= zeros
        high = np.where(beyond, 0, high)
        low = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) + 1 - high, 0)
        stop = self._select(high, False) - high
        low, stop = np.where(beyond, self.count, low), np.where(beyond, self.count, stop)
        low, stop = np.minimum(low, self.count), np.minimum(stop, self.count)
        if begin is not None:
            low, stop = np.clip(low, begin, end), np.clip(stop, begin, end)
        part = values & np.uint64((1 << self.bits) - 1)
        open_ = np.flatnonzero(low < stop)
        while len(open_):
            middle = (low[open_] + stop[open_]) >> 1
            less = self._low(middle) < part[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            stop[open_] = np.where(less, stop[open_], middle)
            open_ = open_[low[open_] < stop[open_]]
        return low

    def find(self, values: np.ndarray, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """The place of each of ``values``, -1 where it is missing."""
        if not self.count or not len(values):
            return np.full(len(values), -1)
        at = self.successor(values, begin, end)
        inside = at < (self.count if end is None else end)
        found = np.flatnonzero(inside)
        same = self.get(at[found]) == values[found]
        out = np.full(len(values), -1)
        out[found[same]] = at[found[same]]
        return out
