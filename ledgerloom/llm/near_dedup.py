"""Near-duplicate documents by BagMinHash signatures.

A text is the multiset of its five-word shingles. BagMinHash draws, for every shingle, a
Poisson process over time and weight that is the same in every document; a document sees
the points below its own count of the shingle, and keeps the earliest one for each of its
registers. Two documents agree in a register with the probability of their weighted
Jaccard similarity. Processes start with the unit weight and go on in strata of doubling
width, and a process ends as soon as it is later than all registers, so the work hardly
depends on the size of the counts.

Bands of registers bring likely groups together in Spark. Within a group, the overlap of
each two multisets decides. Documents that are linked, directly or through others, form a
class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import pieces
from ledgerloom.llm.groups import RunFolder, components, deal, spread
from ledgerloom.llm.textarrays import Words, distinct, find_words, mix, order_of, release_memory, releasing, span_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 misses all bands once in 20,000 times

_PIECE_BYTES = 4 << 20
_UNIT_SHINGLES = 1 << 19  # compared in one task at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle; a text of fewer words is one shingle."""
    sizes = np.diff(words.first)
    counts = np.where(sizes > 0, np.maximum(sizes - width, 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = words.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = span_hashes(words.hashes, at, np.minimum(at + width, words.first[1:][text]))
    keys, place = distinct(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    sample = np.zeros(len(keys), np.int64)
    sample[place] = np.arange(len(place))
    return text[sample], hashes[sample], np.bincount(place, minlength=len(keys))


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit seeds."""
    return ((seed >> np.uint64(11)).astype(np.float64) + 1) / float(1 << 53)


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash registers of each text, from its elements and their whole-number weights."""
    registers = np.full(texts * size, np.inf)
    latest = np.full(texts, np.inf)
    low, stratum = 0, 0
    while len(own := np.flatnonzero(weight > low)):
        high = max(1, 2 * low)  # the strata (0, 1], (1, 2], (2, 4], (4, 8], ...
        owner, top = text[own], weight[own]
        state = mix(element[own] + np.uint64(stratum * 0x9FB21C651E98DF25 % (1 << 64)))
        time = np.zeros(len(own))
        while len(own):
            state = state + _STEP
            draw = mix(state)
            time = time - np.log(_uniform(draw)) / (high - low)
            going = time < latest[owner]
            own, owner, top, state, draw, time = (x[going] for x in (own, owner, top, state, draw, time))
            place = mix(draw)
            seen = low + _uniform(mix(place)) * (high - low) <= top if low else slice(None)
            np.minimum.at(registers, (owner * size + (place % np.uint64(size)).astype(np.int64))[seen], time[seen])
            active = np.unique(owner)
            latest[active] = registers.reshape(texts, size)[active].max(axis=1)
        low, stratum = high, stratum + 1
    return registers.reshape(texts, size)


def _sketch(docs: DataFrame, id_column: str, text_column: str, bands: int, rows: int) -> DataFrame:
    """Digest and size of the multiset of shingles, and band hashes, of every id whose text has words.

    ``text_key`` tells the text that was used, if rows of one id hold several.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in pieces(batches, "text", _PIECE_BYTES):
            text, element, weight = shingles(find_words(table["text"], lower=True))
            n, size = table.num_rows, bands * rows
            registers = signatures(text, element, weight, n, size)
            at = np.arange(0, n * size, rows)
            band = span_hashes(registers.reshape(-1).view(np.uint64), at, at + rows) ^ np.tile(mix(np.arange(1, bands + 1, dtype=np.uint64)), n)
            digests = []
            for salt in (1, 2):
                sums = np.zeros(n, np.uint64)
                np.add.at(sums, text, mix(element + np.uint64(salt)) * weight.astype(np.uint64))
                digests.append(pa.array(sums.view(np.int64)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands), pa.int32()), pa.array(band.view(np.int64)))
            sizes = np.bincount(text, minlength=n).astype(np.int64)
            yield from pa.table(
                [table["id"], table["text_key"], *digests, pa.array(sizes), lists], ["id", "text_key", "digest", "digest2", "size", "bands"]
            ).filter(pa.array(sizes > 0)).to_batches()

    kind = docs.schema[id_column].dataType.simpleString()
    facts = "text_key long, digest long, digest2 long, size long, bands array<long>"
    all_texts = _texts(docs, id_column, text_column).mapInArrow(releasing(run), f"id {kind}, {facts}")
    return all_texts.groupBy("id").agg(F.min(F.struct("text_key", "digest", "digest2", "size", "bands")).alias("s")).select("id", "s.*")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column)
    return docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def similar_texts(text: np.ndarray, element: np.ndarray, weight: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (text, root) that join the texts whose multisets overlap enough.

    Texts made of elements that many others have come first: the common source of edited
    copies has no edits of its own.
    """
    order = order_of(text)
    text, weight = text[order], weight[order]
    keys, code = distinct(element[order])
    n = int(text[-1]) + 1
    first = np.searchsorted(text, np.arange(n + 1))
    sizes = np.bincount(text, weight, minlength=n)
    common = np.bincount(text, np.bincount(code)[code], minlength=n) / np.maximum(np.diff(first), 1)
    own = np.zeros(len(keys), np.int64)
    left = [text, code, weight, len(np.unique(text))]

    def near(one: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < left[3]:
            waits = np.zeros(n, dtype=bool)
            waits[rest] = True
            left[:3] = (x[waits[left[0]]] for x in left[:3])
            left[3] = len(rest)
        mine = slice(first[one], first[one + 1])
        own[code[mine]] = weight[mine]
        shared = np.bincount(left[0], np.minimum(left[2], own[left[1]]), minlength=n)[rest]
        own[code[mine]] = 0
        return shared >= similarity * (sizes[one] + sizes[rest] - shared)

    present = np.flatnonzero(np.diff(first))
    return spread(present[np.argsort(-common[present], kind="stable")], near)


def _shared_bands(buckets: DataFrame) -> DataFrame:
    """Links (a, b) that join the ids with a band in common, directly or through others.

    Every id meets the smallest id of each of its bands. It's linked to the least of them
    only, and so are the others: most ids of a large group then have one link, not one for
    each band.
    """
    heads = buckets.groupBy("band").agg(F.min("id").alias("head"))
    met = buckets.join(heads, "band").where("id != head").groupBy("id").agg(F.min("head").alias("b"), F.collect_set("head").alias("heads"))
    ends = F.explode(F.array_union("heads", F.array("id")))
    return met.select(ends.alias("a"), "b").where("a != b").distinct()


def _links(texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the ids of each group, found unit by unit."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, groups = table["id"], np.unique(table["class"].to_numpy(), return_inverse=True)[1]
        text, element, weight = shingles(find_words(table["text"], lower=True))
        order = order_of(groups[text])
        text, element, weight = text[order], element[order], weight[order]
        edges = np.flatnonzero(groups[text[1:]] != groups[text[:-1]]) + 1
        a, b = [], []
        for i, j in zip([0, *edges], [*edges, len(text)], strict=True):
            members, place = np.unique(text[i:j], return_inverse=True)
            if len(members) > 1:
                one, root = similar_texts(place, element[i:j], weight[i:j], similarity)
                a.append(members[one])
                b.append(members[root])
        none = np.zeros(0, np.int64)
        return pa.table({"a": ids.take(pa.array(np.concatenate([none, *a]))), "b": ids.take(pa.array(np.concatenate([none, *b])))})

    def compare(table: pa.Table) -> pa.Table:
        links = run(table)
        release_memory()
        return links

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("unit", "class", "id", "text").groupBy("unit").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """One row (id, ``class_id``) for each document; the class is its smallest id.

    Documents are linked if their multisets of five-word shingles (white-space words, A to
    Z in lower case) have a weighted Jaccard similarity of at least ``similarity``.
    Documents with equal multisets form one node from the start, so copies make no pairs.

    Documents that share a band, directly or through others, form a group. Its members are
    compared in tasks of bounded size (see ``groups.deal``); a member that is linked drops
    out of later comparisons there, so a group around a common source costs a few passes
    over its texts, and no rows are made for pairs.

    Null, empty and blank texts have no shingles and stand alone. Rows with a null id are
    left out. Rows of one id count as one document; if their texts differ, one is used.
    """
    folder = RunFolder(docs, "near-dedup")
    sketch = folder.keep(_sketch(docs, id_column, text_column, bands, rows))
    nodes = sketch.groupBy("digest", "digest2").agg(F.min("id").alias("node"))
    node_of = sketch.select("id", "digest", "digest2").join(nodes, ["digest", "digest2"]).select("id", "node")
    buckets = sketch.join(nodes.select("node"), sketch["id"] == F.col("node"), "left_semi").select("id", F.explode("bands").alias("band"))
    groups = components(_shared_bands(buckets), folder)
    members = folder.keep(deal(groups.join(sketch.select("id", "text_key", "size"), "id"), "class", "id", "size", _UNIT_SHINGLES))
    # Members grow with the input, so they aren't sent to every task at any size.
    texts = _texts(docs, id_column, text_column).join(members.hint("merge"), ["id", "text_key"])
    classes = components(folder.keep(_links(texts, similarity)), folder).toDF("node", "class")
    known = folder.keep_only(node_of.join(classes, "node", "left").select("id", F.coalesce("class", "node").alias("class")))
    ids = docs.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    return ids.join(known, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("class", "id").alias("class_id")
    )
