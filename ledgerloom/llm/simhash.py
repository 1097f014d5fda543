"""Near-equal documents by SimHash fingerprints within a small Hamming distance.

A fingerprint has a bit for each bit of a 64-bit hash: set if more than half of the text's
shingles have it set. To find all fingerprints that differ in few bits, the bits are cut
into parts, and each part gets a threshold of its own. If the thresholds add up to the
distance less the number of parts plus one, two fingerprints within the distance must agree
in some part up to its threshold (the generalised pigeonhole principle); a threshold of -1
leaves a part out. Bits that go together share a part, so the other parts tell more. The
thresholds are those with the fewest expected candidates, found by dynamic programming.
Every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf, lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.blocks import pieces
from ledgerloom.llm.groups import RunFolder, components, deal, spread
from ledgerloom.llm.textarrays import find_words, kept_text, order_of

BITS = 64
DISTANCE = 3
SHINGLE = 3
SEED = 42

_PIECE_BYTES = 4 << 20
_UNIT_PRINTS = 1 << 16  # compared in one task at a time
_SMALL = 64  # buckets up to this size are compared all at once
_PROBE = 20  # cost of a probe, in candidates


def fingerprint_texts(column: pa.Array, width: int = SHINGLE, seed: int = SEED) -> np.ndarray:
    """The fingerprint of each text; texts without words have 0."""
    words = find_words(column, lower=True)
    sizes = np.diff(words.first)
    data, _ = kept_text(words, np.ones(len(words.starts), dtype=bool))  # words of a text joined by one space
    lengths = words.ends - words.starts
    last = np.zeros(len(lengths), dtype=bool)
    last[words.first[1:][sizes > 0] - 1] = True
    ends = np.cumsum(lengths + ~last)
    starts = ends - lengths - ~last
    ends -= ~last
    counts = np.where(sizes > 0, np.maximum(sizes - width, 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = words.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    until = np.minimum(at + width, words.first[1:][text]) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[i:j], seed) for i, j in zip(starts[at].tolist(), ends[until].tolist(), strict=True)), np.uint64, len(at))
    prints, full = np.zeros(len(sizes), np.uint64), np.flatnonzero(counts)
    if len(full):
        first = (np.cumsum(counts) - counts)[full]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first)
            prints[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return prints


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits j and k set, for all j and k; the last entry counts all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            ones = np.ones((len(values), BITS + 1), np.float64)
            ones[:, :BITS] = (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
            total += ones.T @ ones
        flat = total.reshape(-1).astype(np.int64)
        yield pa.record_batch({"cell": pa.array(np.arange(len(flat), dtype=np.int32)), "n": pa.array(flat)})

    cells = prints.select("print").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros((BITS + 1) ** 2)
    for cell, n in cells.collect():
        total[cell] = n
    return total.reshape(BITS + 1, BITS + 1)


def correlated_parts(counts: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` parts of about equal width; bits that go together share one."""
    share = counts / max(counts[-1, -1], 1)
    ones = share[-1, :BITS]
    spreads = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    tie = np.abs(share[:BITS, :BITS] - np.outer(ones, ones)) / np.outer(spreads, spreads)
    np.fill_diagonal(tie, 0)
    free, out = list(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [max(free, key=lambda b: tie[b, free].max())]
        while len(part) < round(len(free) / k) or len(part) < 1:
            rest = [b for b in free if b not in part]
            part.append(max(rest, key=lambda b: tie[b, part].sum()))
        free = [b for b in free if b not in part]
        out.append(sorted(part))
    return out


def expected_share(counts: np.ndarray, part: list[int], distance: int) -> list[float]:
    """Share of all pairs of fingerprints that differ in at most 0, 1, ... bits of a part.

    Mean and variance of the distance of a random pair follow from the counts of two bits;
    a beta-binomial distribution with these stands for the distribution.
    """
    share, n = counts / max(counts[-1, -1], 1), len(part)
    ones = share[-1, part]
    differ = 2 * ones * (1 - ones)
    both = share[np.ix_(part, part)]
    agree = both**2 + (1 - ones[:, None] - ones + both) ** 2 + (ones[:, None] - both) ** 2 + (ones - both) ** 2
    joint = 1 - (1 - differ[:, None]) - (1 - differ) + agree  # both bits differ
    np.fill_diagonal(joint, differ)
    mean = min(max(differ.mean(), 1e-6), 1 - 1e-6)
    rho = min(max((joint.sum() - differ.sum() ** 2) / (n * mean * (1 - mean)) - 1, 1e-3) / max(n - 1, 1), 0.999)
    a, b = mean * (1 / rho - 1), (1 - mean) * (1 / rho - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    chance = [comb(n, k) * np.exp(beta(k + a, n - k + b) - beta(a, b)) if k <= n else 0.0 for k in range(distance + 1)]
    return np.cumsum(chance).tolist()


def best_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 on that add up to ``total``, with the least sum of ``costs[part][threshold + 1]``."""
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for k, more in enumerate(row):
                found = (cost + more, [*chosen, k - 1])
                step[used + k - 1] = min(step.get(used + k - 1, (inf, [])), found)
        best = step
    return best[total]


def plan_search(counts: np.ndarray, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Parts (bits, threshold) with the least expected work for these fingerprints."""
    n, plans = float(counts[-1, -1]), []
    for parts in range(2, distance + 3):
        cut = correlated_parts(counts, parts)
        costs = []
        for part in cut:
            balls = np.cumsum([comb(len(part), k) for k in range(distance + 1)])
            costs.append([0.0, *(n * _PROBE * ball + n * n * s for ball, s in zip(balls, expected_share(counts, part, distance), strict=True))])
        cost, thresholds = best_thresholds(costs, distance - parts + 1)
        plans.append((cost, [(part, t) for part, t in zip(cut, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _probe(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under every value within the threshold of each part, as (bucket, print)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for k, (part, threshold) in enumerate(plan):
                value = np.full(len(values), k, np.uint64)
                for bit in part:
                    value = (value << np.uint64(1)) | ((values >> np.uint64(bit)) & np.uint64(1))
                for size in range(threshold + 1):
                    for flips in combinations(range(len(part)), size):
                        mask = np.uint64(sum(1 << f for f in flips))
                        yield pa.record_batch({"bucket": pa.array((value ^ mask).view(np.int64)), "print": batch["print"]})

    return prints.select("print").mapInArrow(run, "bucket long, print long")


def linked_prints(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each bucket that differ in few bits."""
    order = order_of(buckets.view(np.uint64))
    buckets, prints = buckets[order], prints[order].view(np.uint64)
    edges = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)]])
    sizes = np.repeat(np.diff(edges), np.diff(edges))
    a, b = [], []
    small = np.flatnonzero(sizes <= _SMALL)
    for step in range(1, _SMALL):
        small = small[small + step < len(buckets)]
        small = small[buckets[small + step] == buckets[small]]
        if not len(small):
            break
        near = small[np.bitwise_count(prints[small] ^ prints[small + step]) <= distance]
        a.append(prints[near])
        b.append(prints[near + step])
    for k in np.flatnonzero(np.diff(edges) > _SMALL):
        own = np.unique(prints[edges[k] : edges[k + 1]])
        one, root = spread(np.arange(len(own)), lambda x, rest, own=own: np.bitwise_count(own[rest] ^ own[x]) <= distance)
        a.append(own[one])
        b.append(own[root])
    none = np.zeros(0, np.uint64)
    pairs = np.unique(np.stack([np.concatenate([none, *a]), np.concatenate([none, *b])]), axis=1)
    return pairs[0].view(np.int64), pairs[1].view(np.int64)


def near_fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", distance: int = DISTANCE
) -> DataFrame:
    """One row (id, ``fingerprint``, ``component_id``) for each document.

    Words are split at ASCII white space, A to Z in lower case; a text of fewer than three
    words is one shingle, and null, empty and blank texts have fingerprint 0. Documents are
    linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is
    the smallest id that links lead to. Equal fingerprints are one node, so copies make no
    pairs. Rows with a null id are left out; rows of one id with several texts stay apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in pieces(batches, "text", _PIECE_BYTES):
            prints = fingerprint_texts(table["text"]).view(np.int64)
            yield from pa.table({"id": table["id"], "print": pa.array(prints)}).combine_chunks().to_batches()

    def compare(table: pa.Table) -> pa.Table:
        a, b = linked_prints(table["bucket"].to_numpy(), table["print"].to_numpy(), distance)
        return pa.table({"a": a, "b": b})

    folder = RunFolder(docs, "simhash")
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = folder.keep(texts.mapInArrow(run, f"id {kind}, print long"))
    nodes = folder.keep(prints.groupBy("print").agg(F.min("id").alias("least")))
    probes = _probe(nodes, plan_search(bit_counts(nodes), distance)).withColumn("weight", F.lit(1))
    units = deal(probes, "bucket", "print", "weight", _UNIT_PRINTS)
    links = folder.keep(units.select("unit", "bucket", "print").groupBy("unit").applyInArrow(compare, "a long, b long"))
    classes = nodes.join(components(links, folder).toDF("print", "class"), "print", "left").withColumn("class", F.coalesce("class", "print"))
    least = classes.groupBy("class").agg(F.min("least").alias("component_id"))
    known = folder.keep_only(prints.join(classes.select("print", "class"), "print").join(least, "class").select("id", "print", "component_id"))
    return known.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
