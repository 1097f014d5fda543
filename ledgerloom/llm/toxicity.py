"""Severity of toxic language by cumulative-link ordinal regression.

Features are words and word beginnings, hashed. One weight for each feature is shared by
all grades; ordered thresholds split the weighted sum into grades:

    P(grade <= k) = logistic(threshold[k] - weights . features)

The model is fitted on a bounded sample of labelled documents and scores all documents in
their own tasks, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField

from ledgerloom.llm.blocks import pieces, with_arrays, with_fields
from ledgerloom.llm.textarrays import distinct, find_words, span_hashes

SAMPLE = 20_000  # labelled documents to learn from at most
FEATURE_BITS = 20
BEGINNING = 4  # bytes of a word's beginning
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Occurrences of words typical of toxic texts from which a toxic text has grade 2 and 3.
SEVERE = (4, 8)


class Model(NamedTuple):
    """Weights by hashed feature, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(table: pa.Table, text_column: str, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and count of every feature of every text; ``useful`` picks features."""
    words = find_words(table[text_column], SEPARATORS, lower=True)
    text = words.text_of()
    starts = []
    for i in range(0, len(text), 1 << 18):
        first, last = words.starts[i : i + (1 << 18)], words.ends[i : i + (1 << 18)]
        part = words.data[first[0] : last[-1]].astype(np.uint64) + np.uint64(1)
        starts.append(span_hashes(part, first - first[0], np.minimum(last, first + BEGINNING) - first[0]))
    both = np.concatenate([words.hashes, *starts]) >> np.uint64(65 - FEATURE_BITS)
    both[len(text) :] += np.uint64(1 << FEATURE_BITS - 1)  # beginnings have the upper half
    owner = np.concatenate([text, text])
    if useful is not None:
        kept = useful[both]
        both, owner = both[kept], owner[kept]
    keys, place = distinct((owner.astype(np.uint64) << np.uint64(FEATURE_BITS)) | both)
    return (
        (keys >> np.uint64(FEATURE_BITS)).astype(np.int64), (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64),
        np.bincount(place, minlength=len(keys)),
    )


def typical_features(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features are at least five times as common in toxic documents, and in three of them."""
    size = 1 << FEATURE_BITS
    bad = np.bincount(feature[toxic[text]], minlength=size)
    good = np.bincount(feature[~toxic[text]], minlength=size)
    return (bad >= 3) & (bad / max(1, toxic.sum()) >= 5 * (good + 0.5) / max(1, (~toxic).sum()))


def fit(text: np.ndarray, feature: np.ndarray, count: np.ndarray, grades: np.ndarray, levels: int, steps: int = 400, ridge: float = 1e-4) -> Model:
    """Maximum-likelihood weights and thresholds, by gradient steps of adapted size."""
    used, column = np.unique(feature, return_inverse=True)
    value, n = np.log1p(count), len(grades)
    share = np.cumsum(np.bincount(grades, minlength=levels))[:-1] / max(1, n)
    start = np.log((share + 1e-3) / (1 - share + 1e-3))
    state = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, steps + 1):
        weights, gaps = state[: len(used)], np.exp(state[len(used) + 1 :])
        thresholds = state[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(text, value * weights[column], minlength=n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = logistic(edges[grades + 1] - total), logistic(edges[grades] - total)
        chance = np.maximum(above - below, 1e-9)
        upper, lower = above * (1 - above) / chance / n, below * (1 - below) / chance / n
        edge = np.bincount(grades, upper, minlength=levels)[:-1] - np.bincount(grades, lower, minlength=levels)[1:]
        later = np.cumsum(edge[::-1])[::-1]  # a gap moves all thresholds after it
        slope = np.concatenate([
            np.bincount(column, value * (lower - upper)[text], minlength=len(used)) - ridge * weights, later[:1], later[1:] * gaps,
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[used] = state[: len(used)]
    return Model(weights, state[len(used)] + np.concatenate([[0], np.cumsum(np.exp(state[len(used) + 1 :]))]))


def learn_severity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", sample: int = SAMPLE,
) -> Model:
    """A model of severity grades 0 (not toxic) to 3, from yes-or-no labels.

    At most ``sample`` labelled documents are used, chosen by a hash of their id. The
    labels don't say how bad a toxic text is, so the number of its words that are typical
    of toxic texts makes the grade. Rows with a null id, text or label are left out.
    """
    chosen = labels.select(id_column, F.col(label_column).cast("boolean").alias("is_toxic")).dropna().dropDuplicates([id_column])
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    texts = docs.select(id_column, F.col(text_column).alias("text")).dropna().join(F.broadcast(chosen), id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in pieces(batches, "text", 4 << 20):
            text, feature, count = _features(table, "text")
            ends = np.searchsorted(text, np.arange(table.num_rows + 1))
            lists = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
            yield from pa.table({"toxic": table["is_toxic"], "feature": lists(feature), "count": lists(count)}).to_batches()

    rows = texts.select("text", "is_toxic").mapInArrow(run, "toxic boolean, feature array<int>, count array<int>").toArrow().combine_chunks()
    toxic = rows["toxic"].to_numpy(zero_copy_only=False).astype(bool)
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy() if len(toxic) else np.zeros(0, np.int64)
    feature, count = flat("feature"), flat("count")
    text = np.repeat(np.arange(len(toxic)), [len(x) for x in rows["feature"]])
    typical = typical_features(text, feature, toxic)
    words = typical[feature] & (feature >= 1 << FEATURE_BITS - 1)
    found = np.bincount(text[words], count[words], minlength=len(toxic))
    grades = np.where(toxic, 1 + (found >= SEVERE[0]) + (found >= SEVERE[1]), 0)
    kept = typical[feature]
    return fit(text[kept], feature[kept], count[kept], grades, 2 + len(SEVERE))


def score_severity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Documents with ``severity`` (the expected grade), ``grade`` and ``toxic``.

    ``grade`` is the largest one that is at least as likely to be reached as not; ``toxic``
    is true from grade 1 on. A null or empty text has no features and gets what the
    thresholds alone say. Columns of these names are replaced, others stay.
    """
    schema = with_fields(
        docs.schema, StructField("severity", DoubleType()), StructField("grade", IntegerType()), StructField("toxic", BooleanType())
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** FEATURE_BITS weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        useful = weights != 0
        for table in pieces(batches, text_column):
            text, feature, count = _features(table, text_column, useful)
            total = np.bincount(text, np.log1p(count) * weights[feature], minlength=table.num_rows)
            reached = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -40, 40)))
            grade = (reached >= 0.5).sum(axis=1)
            yield from with_arrays(
                table, schema, severity=pa.array(reached.sum(axis=1)), grade=pa.array(grade, pa.int32()), toxic=pa.array(grade > 0)
            ).to_batches()

    return docs.mapInArrow(run, schema)
