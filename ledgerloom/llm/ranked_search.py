"""The best-matching documents of each query text, by dual-tree search.

A text is a bag of terms. A document scores a term by its frequency, dampened by the
document's length, times the term's weight, which is higher the fewer documents hold it.
All scores are whole numbers, so results don't depend on the order of summing.

Two hierarchies meet in the search. A node over documents holds, for each term, the highest
score in any document below it; a node over query texts holds all terms below it. The score
of a node pair is an upper bound for all pairs below, so a pair that stays under the weakest
last place among its query texts is dropped with everything below, and nothing is lost.

Query texts are taken in blocks of bounded size. Documents are read once for each block and
reduced to the terms of the block; each task keeps the best ones it has seen, and Spark
merges these lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import pieces
from ledgerloom.llm.groups import RunFolder
from ledgerloom.llm.textarrays import distinct, find_words

BEST = 10
BLOCK_BYTES = 1 << 20  # query text searched for at a time; one longer text stands alone

_PIECE_BYTES = 4 << 20
_CELLS = 1 << 22  # documents times terms in one hierarchy
_FANOUT = 8
# Terms are runs of ASCII letters, digits and characters outside ASCII.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


class Queries(NamedTuple):
    """Terms of a block of query texts: sorted hashes, and each text's places among them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]


def read_queries(texts: list[list[str | None]]) -> Queries:
    """The distinct terms of each query; a query may have several texts."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = find_words(pa.array([t for group in texts for t in group], pa.string()), _SEPARATORS, lower=True)
    vocabulary, place = distinct(words.hashes)
    of = owner[words.text_of()] if len(owner) else np.zeros(0, np.int64)
    return Queries(vocabulary, [np.unique(place[of == k]) for k in range(len(texts))])


def term_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document its number of terms, and those of the vocabulary with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in pieces(batches, "text", _PIECE_BYTES):
            words = find_words(table["text"], _SEPARATORS, lower=True)
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[place] == words.hashes) if len(vocabulary) else np.zeros(0, np.int64)
            pairs, counts = np.unique(words.text_of()[known] * len(vocabulary) + place[known], return_counts=True)
            first = np.searchsorted(pairs, np.arange(table.num_rows + 1) * len(vocabulary)) if len(vocabulary) else np.zeros(table.num_rows + 1, int)
            lists = lambda values, first=first: pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))
            yield from pa.table({
                "id": table["id"], "n": pa.array(np.diff(words.first).astype(np.int64)),
                "terms": lists(pairs % max(len(vocabulary), 1)), "counts": lists(counts),
            }).combine_chunks().to_batches()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n long, terms array<int>, counts array<int>")


def term_weights(frequency: np.ndarray, texts: int) -> np.ndarray:
    """Weight of each term from the number of documents that hold it."""
    return np.floor(1000 * np.log((2 * texts + 2) / (2 * frequency + 1))).astype(np.int64)


class _Node(NamedTuple):
    """Query texts ``first`` to ``last`` and all their terms."""

    first: int
    last: int
    terms: np.ndarray
    below: list


def _query_tree(terms: list[np.ndarray]) -> _Node:
    level = [_Node(k, k + 1, t, []) for k, t in enumerate(terms)]
    while len(level) > 1:
        groups = [level[i : i + _FANOUT] for i in range(0, len(level), _FANOUT)]
        level = [_Node(g[0].first, g[-1].last, reduce(np.union1d, [x.terms for x in g]), g) for g in groups]
    return level[0]


class Ranking:
    """The best documents of each query so far."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.scores = np.zeros((queries, best), np.int64)
        self.ids = np.empty((queries, best), object)

    def floor(self, first: int, last: int) -> int:
        """What a document must reach to matter to any of these queries."""
        return max(1, int(self.scores[first:last, -1].min()))

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        """Rank further documents; of equal scores, the smallest ids stay."""
        rows = [(s, i) for s, i in zip(self.scores[query].tolist(), self.ids[query], strict=True) if s > 0]
        rows = sorted([*rows, *zip(scores.tolist(), ids, strict=True)], key=lambda r: (-r[0], r[1]))[: self.best]
        self.scores[query, : len(rows)] = [s for s, _ in rows]
        self.ids[query, : len(rows)] = [i for _, i in rows]


def search(ids: list, values: np.ndarray, weights: np.ndarray, tree: _Node, ranking: Ranking) -> None:
    """Rank documents, given the score of each term in each document before its weight."""
    order = np.argsort(np.argmax(values * weights, axis=1), kind="stable")  # neighbours share their main term
    levels = [values[order]]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FANOUT)))
    open_pairs = [(tree, len(levels) - 1, np.zeros(1, np.int64))]
    while open_pairs:
        node, level, docs = open_pairs.pop()
        bounds = levels[level][np.ix_(docs, node.terms)] @ weights[node.terms]
        alive = bounds >= ranking.floor(node.first, node.last)
        docs = docs[alive]
        if not len(docs):
            continue
        if not node.below and level == 0:
            ranking.add(node.first, bounds[alive], [ids[k] for k in order[docs]])
            continue
        if level:
            level -= 1
            docs = (docs[:, None] * _FANOUT + np.arange(_FANOUT)).reshape(-1)
            docs = docs[docs < len(levels[level])]
        open_pairs.extend((below, level, docs) for below in node.below or [node])


def _rank(vectors: DataFrame, queries: Queries, weights: np.ndarray, texts: int, terms: int, best: int) -> DataFrame:
    """The best documents of each partition, as (query, id, score)."""
    width = len(queries.vocabulary)
    step = max(16, _CELLS // max(width, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ranking = _query_tree(queries.terms), Ranking(len(queries.terms), best)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                sizes = np.diff(batch["terms"].offsets.to_numpy())
                doc = np.repeat(np.arange(batch.num_rows), sizes)
                length = 10 + 90 * batch["n"].to_numpy() * texts // max(terms, 1)
                count = batch["counts"].flatten().to_numpy().astype(np.int64)
                values = np.zeros((batch.num_rows, width), np.int64)
                values[doc, batch["terms"].flatten().to_numpy()] = 1_000_000_000 * count // (1000 * count + 8 * length[doc])
                search(batch["id"].to_pylist(), values, weights, tree, ranking)
        query, place = np.nonzero(ranking.scores)
        yield pa.record_batch({
            "query": pa.array(query.astype(np.int32)),
            "id": pa.array(ranking.ids[query, place].tolist(), kind), "score": pa.array(ranking.scores[query, place]),
        })

    kind = pa.int64() if vectors.schema["id"].dataType.simpleString() == "bigint" else None
    return vectors.mapInArrow(run, f"query int, id {vectors.schema['id'].dataType.simpleString()}, score long")


def best_documents(
    docs: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id", text_column: str = "text",
    query_column: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``best`` highest-scoring documents of each query: its id, ``rank``, document id, ``score``.

    Equal scores rank by ascending document id. Only scores above 0 count, so a query may
    have fewer documents, or none. A null or blank text has no terms. Rows of one query id
    are one query, with the terms of all its texts. Rows without an id are left out, and
    a document that is stored twice ranks twice.
    """
    spark, folder = docs.sparkSession, RunFolder(docs, "ranked-search")
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.where(F.col(query_column).isNotNull()).select(F.col(query_column).alias("query_id"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = queries.schema[query_column].dataType.simpleString()
    found = [spark.createDataFrame([], f"query_id {kind}, id {texts.schema['id'].dataType.simpleString()}, score long")]
    for block in range(blocks):
        rows: dict = {}
        for query, text in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect():
            rows.setdefault(query, []).append(text)
        if not rows:
            continue
        terms = read_queries(list(rows.values()))
        vectors = folder.keep(term_frequencies(texts, terms.vocabulary))
        with_terms, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = np.zeros(len(terms.vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
            frequency[term] = n
        ranked = _rank(vectors, terms, term_weights(frequency, with_terms), with_terms, all_terms, best)
        names = spark.createDataFrame(list(enumerate(rows)), f"query int, query_id {kind}")
        found.append(ranked.join(names, "query").select("query_id", "id", "score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= best).select(
        F.col("query_id").alias(query_column), "rank", F.col("id").alias(id_column), "score"
    )
