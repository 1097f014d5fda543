"""Ranked search against scores of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerloom.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").translate(LOWER))


def ranked(docs: dict[int, str | None], items: dict[int, str | None], best: int = 10) -> set[tuple]:
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    n, length = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 100 - 90 + (90 * sum(c.values()) * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])}
    return out


def tables() -> tuple[dict[int, str | None], dict[int, str | None]]:
    """Made-up texts with rare and frequent words, ties, copies and odd rows."""
    rng = random.Random(11)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 900}"
    texts: list[str | None] = [None, "", " ?! ", "É1 É2 é1", "W1-w2_w3", "w5 " * 4000]
    texts += [" ".join(word() for _ in range(rng.randrange(1, 120))) for _ in range(400)]
    texts += texts[50:90]
    items = [None, "", "--", "W1", "é1 É2", "nowhere", *(" ".join(word() for _ in range(rng.randrange(1, 40))) for _ in range(30))]
    return dict(enumerate(texts)), dict(enumerate(items))


def test_ranks_match_brute_force(spark, monkeypatch):
    docs, items = tables()
    monkeypatch.setattr(ranked_search, "_CELLS", 20_000)  # several hierarchies in each task
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2_000)  # several blocks of queries
    stored = spark.createDataFrame([(i, t, 1) for i, t in docs.items()] + [(None, "w1", 1)], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items.items(), *items.items(), (None, "w1")], "item_id long, text string")
    got = [tuple(r) for r in ranked_search.best_documents(stored, asked).collect()]
    assert len(got) == len(set(got))
    assert set(got) == ranked(docs, items)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(none, one).collect() == []
    assert ranked_search.best_documents(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).collect() == []
