"""Removal of passages that earlier documents already hold.

A window is a fixed number of consecutive words. Every window of every document gets a
Rabin-Karp hash; Spark brings equal hashes together and finds those that also start in a
document with a smaller id. The words under such windows merge into maximal intervals,
which are cut out of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerloom.llm import blocks
from ledgerloom.llm.textarrays import (
    covered,
    distinct,
    find_words,
    intervals,
    kept_text,
    string_array,
    text_without,
    windows,
)

WINDOW = 13
NO_ID = np.iinfo(np.int64).max

INTERVALS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


class _Windows:
    """The windows of a block of documents, and its distinct hashes in order."""

    def __init__(self, table: pa.Table, id_column: str, text_column: str, width: int):
        self.words = find_words(table[text_column])
        self.at, hashes = windows(self.words, width)
        ids = table[id_column].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.ids = ids[self.words.text_of()[self.at]]
        self.keys, self.group = distinct(hashes)
        self.least = np.full(len(self.keys), NO_ID)
        np.minimum.at(self.least, self.group, self.ids)


def _earlier_elsewhere(questions: list[bytes]) -> list[bytes]:
    """For each hash of each question, whether another one has it with a smaller id."""
    asked = [blocks.expand_sorted(q) for q in questions]
    keys, ids = (np.concatenate([a[k] for a in asked]) for k in (0, 1))
    ranked = np.sort(keys)
    repeated = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    earlier = np.zeros(len(keys), dtype=bool)
    if len(repeated):
        slot = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        found = np.flatnonzero(repeated[slot] == keys)
        least = np.full(len(repeated), NO_ID)
        np.minimum.at(least, slot[found], ids[found])
        earlier[found] = ids[found] > least[slot[found]]
    cuts = np.cumsum([len(a[0]) for a in asked])[:-1]
    return [np.packbits(x).tobytes() + bytes([-len(x) % 8]) for x in np.split(earlier, cuts)]


def _bits(answer: bytes) -> np.ndarray:
    flags = np.unpackbits(np.frombuffer(answer[:-1], np.uint8)).astype(bool)
    return flags[: len(flags) - answer[-1]]


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, layout: bool = False
) -> DataFrame:
    """Documents without the passages that documents of smaller id hold.

    The text becomes its kept words, joined by one space. With ``layout``, the passages are
    cut out of the text as it is, so line breaks and indentation stay, and a text without
    such passages doesn't change. Added columns: ``n_words``, ``n_removed`` and ``removed``
    (maximal intervals of word positions, end exclusive). Columns of the same names are
    replaced, all others stay. Windows are judged on the input, not on what is left, so the
    result doesn't depend on any order.

    Null and blank texts have no words and become empty; with ``layout``, blank ones stay.
    Texts shorter than a window stay whole. Rows of the same id keep what only they share.
    A null id counts as the largest.
    """
    schema = blocks.with_fields(
        docs.schema, StructField(text_column, StringType()), StructField("n_words", LongType()),
        StructField("n_removed", LongType()), StructField("removed", INTERVALS),
    )

    def ask(table: pa.Table, shards: int) -> list[bytes]:
        own = _Windows(table, id_column, text_column, window)
        cut = blocks.shard_bounds(own.keys, shards)
        return [
            blocks.squeeze_sorted(own.keys[i:j], own.least[i:j]) for i, j in zip(cut[:-1], cut[1:], strict=True)
        ]

    def finish(table: pa.Table, answers: list[bytes]) -> pa.Table:
        own = _Windows(table, id_column, text_column, window)
        earlier = np.concatenate([_bits(a) for a in answers])
        repeated = earlier[own.group] | (own.ids > own.least[own.group])
        removed = covered(own.at[repeated], window, len(own.words.starts))
        sums = np.concatenate([[0], np.cumsum(removed)])
        first = own.words.first
        text = text_without(table[text_column], own.words, removed) if layout else kept_text(own.words, ~removed)
        return blocks.with_arrays(
            table, schema, **{text_column: string_array(*text)},
            n_words=pa.array(np.diff(first), pa.int64()), n_removed=pa.array(np.diff(sums[first]), pa.int64()),
            removed=intervals(removed, first),
        )

    packed = blocks.pack(docs, text_column)
    return blocks.resolve(packed, blocks.consult(packed, ask, _earlier_elsewhere), finish, schema)
