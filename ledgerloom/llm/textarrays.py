"""Word spans and rolling hashes of Arrow text columns, as numpy arrays.

The functions work on the UTF-8 bytes of a whole column at once, so no Python loop runs
over words. Separators are single bytes below 0x80; letters outside ASCII always belong
to words.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Text bytes that are hashed at a time; about fifty bytes of memory go with each.
_SLICE_BYTES = 1 << 18

# Spans that are hashed at a time.
_SLICE_SPANS = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class _Tables(dict):
    """Tables that each process makes for itself: a copy sent to another one is empty."""

    def __reduce__(self) -> tuple:
        return _Tables, ()


_powers = _Tables()


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on for later tasks. Without this, each one keeps what its largest
    task needed, even while others work.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
        if trim:
            trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``; the memory that it frees is given back after its last batch."""

    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return released


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        table = np.full(1 << max(n, _SLICE_BYTES).bit_length(), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every span.

    One pass of prefix sums serves spans of any length: the hash of a span is the
    difference of two prefixes, shifted back to position 0. So it doesn't depend on where
    the sums start, and they are made for a part of the spans at a time. Spans in order of
    their starts have parts that hardly overlap.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), _SLICE_SPANS):
        first, last = starts[i : i + _SLICE_SPANS], ends[i : i + _SLICE_SPANS]
        low = int(first.min())
        part = values[low : int(last.max())]
        prefix = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _powers_of(_BASE, len(part))[: len(part)], out=prefix[1:])
        shift = _powers_of(pow(_BASE, -1, 1 << 64), len(part))
        hashes[i : i + _SLICE_SPANS] = mix((prefix[last - low] - prefix[first - low]) * shift[first - low])
    return hashes


def order_of(values: np.ndarray) -> np.ndarray:
    """The order that sorts non-negative integers; equal values keep theirs.

    Value and position are packed into one number, as plain sorting is several times
    faster than sorting by index. Values too wide for that lose their last bits first and
    are put right afterwards where it matters.
    """
    values = values.astype(np.uint64, copy=False)
    if len(values) < 2:
        return np.arange(len(values))
    width = np.uint64(len(values).bit_length())
    drop = np.uint64(max(0, int(values.max()).bit_length() + int(width) - 64))
    packed = ((values >> drop) << width) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)
    ranked = values[order]
    wrong = np.flatnonzero(ranked[1:] < ranked[:-1])
    if len(wrong):
        short = packed >> width
        mixed = np.unique(short[wrong])
        slot = np.minimum(np.searchsorted(mixed, short), len(mixed) - 1)
        at = np.flatnonzero(mixed[slot] == short)
        order[at] = order[at][np.argsort(ranked[at], kind="stable")]
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its place among them."""
    order = order_of(values)
    ranked = values[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts and the last one ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of a text column: byte spans, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_table(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def find_words(column: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Split every text at the separator bytes; null texts have no words.

    ``lower`` puts A to Z in lower case before hashing (and in ``data``).
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    table = word_table(separators)
    starts, ends, hashes = [], [], []
    for i, j in slices(offsets, _SLICE_BYTES):
        low, high = int(offsets[i]), int(offsets[j])
        part = data[low:high]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = table[part]
        edges = offsets[i:j] - low  # a word never goes on in the next text
        edges = edges[edges < len(part)]
        opens = inside[1:-1] & ~inside[:-2]
        opens[edges] = inside[edges + 1]
        closes = inside[1:-1] & ~inside[2:]
        closes[edges[edges > 0] - 1] = inside[edges[edges > 0]]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes.append(span_hashes(_BYTE_CODES[part], first, last))
        starts.append(first + low)
        ends.append(last + low)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(data, starts, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(starts, offsets))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (as a word index) and hash of every run of ``width`` words within one text."""
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.starts))
    at = np.flatnonzero(room >= width)
    return at, span_hashes(words.hashes, at, at + width)


def covered(at: np.ndarray, widths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that starts at ``at``."""
    steps = np.bincount(at, minlength=n + 1).astype(np.int64)
    steps -= np.bincount(at + widths, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def intervals(chosen: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of chosen words of each text, as word positions from its start."""
    before = np.concatenate([[False], chosen[:-1]])
    after = np.concatenate([chosen[1:], [False]])
    heads, tails = first[:-1], first[1:] - 1
    full = first[1:] > first[:-1]
    before[heads[full]] = False
    after[tails[full]] = False
    starts, ends = np.flatnonzero(chosen & ~before), np.flatnonzero(chosen & ~after) + 1
    lists = np.searchsorted(starts, first)
    base = np.repeat(first[:-1], np.diff(lists))
    pairs = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pairs)


def kept_text(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each text's kept words, joined by one space."""
    data = words.data.copy()
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    marks[words.starts[keep]] += 1
    marks[words.ends[keep]] -= 1
    mask = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    index = np.flatnonzero(keep)
    owner = words.text_of()[index]
    spaced = words.ends[index[:-1][owner[:-1] == owner[1:]]]  # all but each text's last word
    data[spaced] = 32
    mask[spaced] = True
    counts = np.zeros(len(words.first) - 1, dtype=np.int64)
    np.add.at(counts, owner, words.ends[index] - words.starts[index] + 1)
    counts[counts > 0] -= 1
    return data[mask], np.concatenate([[0], np.cumsum(counts)])


def text_without(column: pa.Array, words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each text after its removed words are cut out.

    A run of removed words goes with the white space inside it and one space that follows
    it. All other bytes stay, line breaks and indentation included.
    """
    data, offsets = text_bytes(column)
    index = np.flatnonzero(removed)
    owner = words.text_of()[index]
    starts, stops = words.starts[index], words.ends[index]
    inner = np.flatnonzero((index[1:] == index[:-1] + 1) & (owner[1:] == owner[:-1]))
    last = np.ones(len(index), dtype=bool)
    last[inner] = False
    stops[inner] = starts[inner + 1]
    last &= stops < offsets[owner + 1]
    last[last] = data[stops[last]] == 32
    stops[last] += 1
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    marks[starts] += 1
    marks[stops] -= 1
    sizes = np.diff(offsets)
    np.subtract.at(sizes, owner, stops - starts)
    return data[np.cumsum(marks[:-1], dtype=np.int8) == 0], np.concatenate([[0], np.cumsum(sizes)])


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())
