"""Search of training texts for passages of benchmark items.

Each task builds a suffix array over its share of the training texts and looks up every
suffix of every benchmark item in it by binary search. That gives all places where a
window of an item occurs word for word, and how far the agreement goes on.

Only runs of words that the benchmark uses can match, so the suffix array leaves out all
other words; this loses no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from ledgerloom.llm import blocks
from ledgerloom.llm.substring_dedup import INTERVALS
from ledgerloom.llm.textarrays import covered, distinct, find_words, intervals, order_of, releasing

WINDOW = 10
ITEM_BLOCK_BYTES = 32 << 20  # text of the items that are searched for at a time

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Items(NamedTuple):
    """Benchmark items as word numbers (from 1; 0 ends an item), with the start of every window."""

    names: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    item: np.ndarray


def _index(names: list[str], texts: list[str | None], window: int) -> Items:
    words = find_words(pa.array(texts, pa.large_string()), SEPARATORS, lower=True)
    vocabulary, place = distinct(words.hashes)
    sizes = np.diff(words.first)
    closed = np.insert(place + 1, words.first[1:], 0)
    first = words.first[:-1] + np.arange(len(sizes))
    widths = np.minimum(sizes, window)
    counts = np.where(sizes > 0, sizes - widths + 1, 0)
    item = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
    return Items(names, vocabulary, np.append(closed, 0), first[item] + within, widths[item], item)


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[Items]:
    """Indexes of the items, each of a bounded size; at least one."""
    names, texts, size = [], [], 0
    for name, text in benchmark.select(benchmark[id_column].cast("string"), text_column).toLocalIterator():
        if size and size + len(text or "") > ITEM_BLOCK_BYTES:
            yield _index(names, texts, window)
            names, texts, size = [], [], 0
        names.append(name or "")
        texts.append(text)
        size += len(text or "")
    yield _index(names, texts, window)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """The positions of all suffixes in dictionary order of their words, by prefix doubling.

    A suffix ends at the next 0.
    """
    def ranked(values: np.ndarray) -> np.ndarray:
        return distinct(np.concatenate([[0], values]).astype(np.uint64))[1][1:]  # 0 stays 0

    rank, step = ranked(words), 1
    while step < len(words):
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        finer = ranked(rank * (int(rank.max()) + 1) + np.where(rank > 0, later, 0))
        if finer.max() == rank.max():
            break
        rank, step = finer, 2 * step
    return order_of(rank)


def _bound(text: np.ndarray, order: np.ndarray, items: Items, after: bool) -> np.ndarray:
    """Binary search of every window: the first suffix not before it (or the first after it)."""
    low, high = np.zeros(len(items.starts), np.int64), np.full(len(items.starts), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        at, pattern, left = order[middle], items.starts[open_], items.widths[open_]
        right = np.full(len(open_), after)  # the answer where all words agree
        same = np.arange(len(open_))
        for k in range(int(left.max())):
            same = same[left[same] > k]
            mine, theirs = text[at[same] + k], items.words[pattern[same] + k]
            right[same] = np.where(mine == theirs, after, mine < theirs)
            same = same[mine == theirs]
            if not len(same):
                break
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    return low


def _agreement(text: np.ndarray, at: np.ndarray, items: Items, window: np.ndarray) -> np.ndarray:
    """For how many words each match goes on."""
    length = items.widths[window].copy()
    going = np.arange(len(at))
    while len(going):
        mine, theirs = text[at[going] + length[going]], items.words[items.starts[window[going]] + length[going]]
        going = going[(mine == theirs) & (mine > 0)]
        length[going] += 1
    return length


def _matches(numbers: np.ndarray, text_of: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places where a window occurs: word position, window, and length of the agreement."""
    n = len(numbers)
    starts_run = np.ones(n, dtype=bool)
    starts_run[1:] = (numbers[:-1] == 0) | (text_of[1:] != text_of[:-1])
    starts_run |= numbers == 0
    run = np.cumsum(starts_run) - 1
    long = (np.bincount(run, minlength=1)[run] >= items.widths.min()) & (numbers > 0)
    kept = np.flatnonzero(long)
    gaps = np.flatnonzero(np.diff(run[kept])) + 1
    text = np.concatenate([np.insert(numbers[kept], gaps, 0), np.zeros(int(items.widths.max()) + 1, np.int64)])
    position = np.append(np.insert(kept, gaps, -1), np.full(len(text) - len(kept) - len(gaps), -1))
    order = suffix_array(text)
    first, last = _bound(text, order, items, False), _bound(text, order, items, True)
    found = last - first
    window = np.repeat(np.arange(len(found)), found)
    at = order[np.arange(len(window)) + np.repeat(first - np.cumsum(found) + found, found)]
    return position[at], window, _agreement(text, at, items, window)


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Documents with the benchmark passages that they hold.

    A passage is a run of ``window`` words of an item, or all words of a shorter one, in
    lower case and without punctuation. Added columns: ``n_words``; ``n_hit``, the words
    inside passages; ``hits``, their maximal intervals (word positions, end exclusive);
    ``items``, the sorted ids of the items found; and ``longest``, the words of the longest
    verbatim match. Columns of these names are replaced, others stay.

    Null and empty texts, of documents and items, have no words and never match. Items of
    the same id count as one; a null id counts as an empty one. The items are read in
    blocks of bounded size, and the documents pass through one search for each block.
    """
    added = [StructField(name, LongType()) for name in ("n_words", "n_hit", "longest")]
    added += [StructField("hits", INTERVALS), StructField("items", ArrayType(StringType()))]
    schema = blocks.with_fields(docs.schema, *added)
    context = docs.sparkSession.sparkContext

    def search(shared, later: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for table in blocks.pieces(batches, text_column):
                words = find_words(table[text_column], SEPARATORS, lower=True)
                n, first, text_of = len(words.starts), words.first, words.text_of()
                hit, longest = np.zeros(n, dtype=bool), np.zeros(table.num_rows, np.int64)
                names: list[set[str]] = [set() for _ in range(table.num_rows)]
                if later:  # what the blocks before have found
                    longest = table["longest"].to_numpy().copy()
                    for row, (spans, found) in enumerate(zip(table["hits"].to_pylist(), table["items"].to_pylist(), strict=True)):
                        names[row].update(found)
                        for span in spans:
                            hit[first[row] + span["start"] : first[row] + span["end"]] = True
                if n and len(items.starts):
                    slot = np.minimum(np.searchsorted(items.vocabulary, words.hashes), len(items.vocabulary) - 1)
                    numbers = np.where(items.vocabulary[slot] == words.hashes, slot + 1, 0)
                    at, window_, length = _matches(numbers, text_of, items)
                    hit |= covered(at, items.widths[window_], n)
                    np.maximum.at(longest, text_of[at], length)
                    pairs = np.unique(text_of[at] * len(items.names) + items.item[window_])
                    for row, item in zip(*(x.tolist() for x in np.divmod(pairs, len(items.names))), strict=True):
                        names[row].add(items.names[item])
                sums = np.concatenate([[0], np.cumsum(hit)])
                yield from blocks.with_arrays(
                    table, schema, n_words=pa.array(np.diff(first), pa.int64()),
                    n_hit=pa.array(np.diff(sums[first]), pa.int64()), longest=pa.array(longest),
                    hits=intervals(hit, first), items=pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                ).to_batches()

        return run

    marked = docs
    for k, items in enumerate(item_blocks(benchmark, item_id, item_text, window)):
        marked = marked.mapInArrow(releasing(search(context.broadcast(items), k > 0)), schema)
    return marked
