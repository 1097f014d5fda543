"""Elias-Fano coding of sorted numbers, with successor search, on memory-mapped arrays."""

from __future__ import annotations

import tempfile

import numpy as np

_ONE = np.uint64(1)
_WORD = np.uint64(63)
_ALL = np.uint64((1 << 64) - 1)


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a temporary file that is mapped into memory and goes when it is closed."""
    if not len(array):
        return array
    with tempfile.TemporaryFile() as file:
        file.write(array.tobytes())
        file.flush()
        return np.memmap(file, dtype=array.dtype, mode="r")


class EliasFano:
    """A sorted sequence of distinct or equal numbers in about 2 + log2(range / length) bits each.

    The low bits of each number are packed side by side. The high bits are a bit vector in
    which every number sets a bit and every step of the high part leaves one clear.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64, copy=False)
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = np.uint64(max(0, (top // max(1, self.n)).bit_length() - 1))
        high = values >> self.low_bits
        at = high + np.arange(self.n, dtype=np.uint64)
        self.buckets = int(top >> int(self.low_bits)) + 1
        bits = np.zeros((self.n + self.buckets) // 64 + 1, dtype=np.uint64)
        np.bitwise_or.at(bits, (at >> np.uint64(6)).astype(np.int64), _ONE << (at & _WORD))
        clear = 64 - np.bitwise_count(bits).astype(np.int64)
        self.high, self.clear = mapped(bits), mapped(np.cumsum(clear) - clear)
        self.set = mapped(np.arange(len(bits)) * 64 - self.clear)
        place = np.arange(self.n, dtype=np.uint64) * self.low_bits
        low = np.zeros(int(self.n * int(self.low_bits)) // 64 + 2, dtype=np.uint64)
        part, word, shift = self._low(values), (place >> np.uint64(6)).astype(np.int64), place & _WORD
        np.bitwise_or.at(low, word, part << shift)
        np.bitwise_or.at(low, word + 1, (part >> _ONE) >> (_WORD - shift))
        self.low = mapped(low)

    def _low(self, values: np.ndarray) -> np.ndarray:
        return values & ((_ONE << self.low_bits) - _ONE)

    def _low_at(self, index: np.ndarray) -> np.ndarray:
        place = index.astype(np.uint64) * self.low_bits
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & _WORD
        return self._low((self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (_WORD - shift)))

    def _bit(self, before: np.ndarray, rank: np.ndarray, flip: np.uint64) -> np.ndarray:
        """Where the bit of each rank is among the set bits, or the clear ones if ``flip`` is all ones.

        ``before`` counts such bits before each word of the vector.
        """
        word = np.searchsorted(before, rank, side="right") - 1
        rest = rank - before[word]
        bits = self.high[word] ^ flip
        at = np.zeros(len(rank), dtype=np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & ((_ONE << np.uint64(half)) - _ONE)).astype(np.int64)
            later = rest >= count
            rest -= np.where(later, count, 0)
            at += np.where(later, half, 0)
            bits = np.where(later, bits >> np.uint64(half), bits)
        return word * 64 + at

    def _up_to(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most ``bucket`` (-1: none)."""
        asked = np.maximum(bucket, 0)
        return np.where(bucket < 0, 0, self._bit(self.clear, asked, _ALL) - asked)

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        high = (self._bit(self.set, index, np.uint64(0)) - index).astype(np.uint64)
        return (high << self.low_bits) | self._low_at(index)

    def successor(
        self, values: np.ndarray, start: np.ndarray | None = None, stop: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The index of the first number not below each value, and whether it equals it.

        With ``start`` and ``stop``, each value is looked for among the numbers from one place
        up to the other only; the index then counts only where the number is equal.
        """
        values = values.astype(np.uint64, copy=False)
        if not self.n:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        high = (values >> self.low_bits).astype(np.int64)
        beyond = high >= self.buckets
        high = np.minimum(high, self.buckets - 1)
        first, last = self._up_to(high - 1), self._up_to(high)
        if start is not None:
            first, last = np.clip(first, start, stop), np.clip(last, start, stop)
        end, wanted = last.copy(), self._low(values)
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) // 2
            below = self._low_at(middle) < wanted[open_]
            first[open_] = np.where(below, middle + 1, first[open_])
            last[open_] = np.where(below, last[open_], middle)
        equal = (first < end) & ~beyond
        equal[equal] = self._low_at(first[equal]) == wanted[equal]
        return np.where(beyond, self.n, first), equal
