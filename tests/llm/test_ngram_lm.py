"""Model scores against a plain model of dictionaries, for any number of partitions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import ngram_lm
from ledgerloom.llm.elias_fano import EliasFano


def _grams(row: list, n: int) -> list[tuple]:
    """All runs of n tokens, the mark before the text included."""
    return list(zip(*(["<", *row][k:] for k in range(n)), strict=False))


def plain_scores(texts: list[str | None], learn: list[bool]) -> list[tuple[float, float]]:
    rows = [[*(t or "").lower().split(), None] for t in texts]
    learned = [r for r, use in zip(rows, learn, strict=True) if use]
    counts = Counter(w for r in learned for w in r)
    grams = Counter(tuple(g) for r in learned for k in (2, 3) for g in _grams(r, k))
    events, kinds = Counter(), Counter()
    for gram, n in grams.items():
        events[gram[:-1]] += n
        kinds[gram[:-1]] += 1
    total, seen = sum(counts.values()), Counter(counts.values())
    free = min(0.99, max(0.05, seen[1] / max(1, seen[1] + 2 * seen[2])))

    def chance(*gram):
        if len(gram) == 1:
            return (counts[gram[0]] - free if counts[gram[0]] else free * len(counts)) / total
        if not events[gram[:-1]]:
            return chance(*gram[1:])
        own = max(grams[gram] - 0.75, 0)
        return (own + 0.75 * kinds[gram[:-1]] * chance(*gram[1:])) / events[gram[:-1]]

    return [
        (sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in r), sum(math.log10(chance(*g)) for g in [("<", r[0]), *_grams(r, 3)]))
        for r in rows
    ]


@pytest.mark.parametrize("partitions", [2, 13])
def test_scores_match_a_plain_model(spark, partitions):
    rng = random.Random(9)
    # Made-up texts over a small vocabulary, with odd rows.
    texts = [None, "", "Unseen", "a a a", *(" ".join(f"w{int(rng.paretovariate(0.8)) % 60}" for _ in range(rng.randrange(1, 80))) for _ in range(150))]
    learn = [i % 7 != 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, learn, strict=True)), "id int, text string, learn boolean").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.id: r for r in ngram_lm.score_texts(docs, "learn").select("id", "base_score", "score", F.lit(1)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, (base, score) in enumerate(plain_scores(texts, learn)):
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score == pytest.approx(score, rel=1e-3, abs=1e-3)


def test_numbers_are_found_within_their_range():
    values = np.sort(np.random.default_rng(3).integers(0, 5000, 3000)).astype(np.uint64)
    coded = EliasFano(values)
    assert (coded.at(np.arange(3000)) == values).all()
    start = np.arange(0, 3000, 100).repeat(50)
    asked = np.tile(np.arange(0, 5000, 100), 30).astype(np.uint64)
    place, found = coded.successor(asked, start, start + 100)
    for p, f, a, s in zip(place, found, asked, start, strict=True):
        part = values[s : s + 100]
        assert f == (a in part)
        assert not f or p == s + np.searchsorted(part, a)
