"""Language identification by rank-order profiles of n-grams.

A profile is the list of the most frequent n-grams (one to three letters, spaces at word
ends included) of a language or a document. A document gets the language whose profile is
nearest by out-of-place distance: the sum, over the document's n-grams, of how far their
ranks lie apart.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ledgerloom.llm.blocks import pieces, with_arrays, with_fields

PROFILE = 300  # n-grams of a profile
UNKNOWN = "und"

_BITS = 7
_PIECE_BYTES = 4 << 20


@functools.cache
def _letters() -> np.ndarray:
    """A number from 1 to 127 for each letter, the same for both cases; 0 for all else.

    Letters of one script lie close together and so mostly get different numbers.
    """
    table = np.zeros(0x110000, dtype=np.int32)
    for code in range(0x40000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0]) % 127 + 1
    return table


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, and where each text's share starts and ends.

    Each position gives three n-grams, of one to three letters; 0 stands for none.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points]
    offsets = np.concatenate([[0], np.cumsum(lengths + 2)])
    kept = (letters > 0) | (np.append(letters[1:], 0) > 0) | (np.append(0, letters[:-1]) > 0)
    x = letters[kept]
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    one, two = np.append(x[1:], 0), np.append(x[2:], [0, 0])[: len(x)]
    grams = np.zeros((len(x), 3), dtype=np.int32)
    grams[:, 0] = x
    # a space may open or close an n-gram, but not stand inside or alone
    grams[:, 1] = np.where((x > 0) | (one > 0), (1 << 2 * _BITS) + (x << _BITS) + one, 0)
    grams[:, 2] = np.where((one > 0) & ((x > 0) | (two > 0)), (x << 2 * _BITS) + (one << _BITS) + two + (1 << 3 * _BITS), 0)
    return grams, offsets


class Profiles(NamedTuple):
    """The languages, and for each n-gram in any profile its rank in all of them."""

    languages: list[str]
    place: np.ndarray  # of each possible n-gram; 0 for those in no profile
    ranks: np.ndarray


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang", size: int = PROFILE) -> list[tuple[str, int, int]]:
    """Rows (language, n-gram, rank) of the profiles, from all given documents.

    Each task counts the n-grams of its texts by language; only counts are shuffled. Rows
    without a text or a language teach nothing. The result has ``size`` rows a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for table in pieces(batches, "text", _PIECE_BYTES):
            grams, offsets = _grams(table["text"].to_pylist())
            names = np.array(table["language"].to_pylist())
            for name in np.unique(names).tolist():
                mine = np.repeat(names == name, np.diff(offsets))
                total = counts.setdefault(name, np.zeros(1 << 3 * _BITS + 1, np.int64))
                total += np.bincount(grams[mine].reshape(-1), minlength=len(total))
        for name, total in counts.items():
            total[0] = 0
            seen = np.flatnonzero(total)
            yield pa.record_batch({"language": pa.array([name] * len(seen), pa.string()), "gram": pa.array(seen), "n": pa.array(total[seen])})

    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    counted = known.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= size).select("language", "gram", "rank").collect()
    return [tuple(row) for row in rows]


def _profiles(rows: list[tuple[str, int, int]], size: int) -> Profiles:
    languages = sorted({language for language, _, _ in rows})
    place = np.zeros(1 << 3 * _BITS + 1, dtype=np.int32)
    known = np.unique(np.array([gram for _, gram, _ in rows], dtype=np.int64))
    place[known] = np.arange(1, len(known) + 1)
    ranks = np.full((len(known) + 1, len(languages)), size, dtype=np.int32)
    for language, gram, rank in rows:
        ranks[place[gram], languages.index(language)] = rank - 1
    return Profiles(languages, place, ranks)


def _nearest(grams: np.ndarray, profiles: Profiles, size: int) -> tuple[str, float]:
    seen, counts = np.unique(grams[grams > 0], return_counts=True)
    if not len(seen) or not profiles.languages:
        return UNKNOWN, 0.0
    top = seen[np.argsort(-counts, kind="stable")[:size]]
    ranks = profiles.ranks[profiles.place[top]]
    apart = np.where(ranks < size, np.abs(ranks - np.arange(len(top))[:, None]), size)
    distance = apart.sum(axis=0)
    best = int(distance.argmin())
    return profiles.languages[best], 1.0 - float(distance[best]) / (size * len(top))


def identify_languages(
    docs: DataFrame, profiles: list[tuple[str, int, int]], text_column: str = "text", size: int = PROFILE
) -> DataFrame:
    """Documents with their nearest language in ``lang_pred`` and its nearness in ``score``.

    The score is 1 for equal profiles and 0 for profiles without a common n-gram. A text
    that is null or has no letters gets ``und`` and 0. Of equally near languages the first
    by name wins. Columns of the two names are replaced, others stay.
    """
    schema = with_fields(docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _profiles(profiles, size)
        for table in pieces(batches, text_column, _PIECE_BYTES):
            grams, offsets = _grams([t or "" for t in table[text_column].to_pylist()])
            found = [_nearest(grams[i:j].reshape(-1), known, size) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            yield from with_arrays(
                table, schema, lang_pred=pa.array([x for x, _ in found], pa.string()), score=pa.array([x for _, x in found], pa.float64())
            ).to_batches()

    return docs.mapInArrow(run, schema)
