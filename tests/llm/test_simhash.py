"""Fingerprints and their classes against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None) -> int:
    words = WORDS.findall((text or "").translate(LOWER))
    parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints: dict[int, int], distance: int) -> dict[int, int]:
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= distance and found[j] < found[i]:
                    found[i] = found[j]
                    changed = True
    return found


def texts() -> list[str | None]:
    """Made-up texts: edited copies of a few sources, exact copies, and odd rows."""
    rng = random.Random(3)
    rows: list[str | None] = [None, "", " \t\n ", "One", "one two", "ONE  two", "É é", "x " * 5000, "a\x0bb\x1cc d"]
    for _ in range(8):
        source = [f"w{rng.randrange(400)}" for _ in range(80)]
        for _ in range(12):
            copy = list(source)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(80)] = f"w{rng.randrange(400)}"
            rows.append(" ".join(copy))
    return rows


def test_classes_match_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(rows)] + [(None, "one", "p")], "doc_id long, text string, print string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_fingerprints(docs.repartition(3)).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(rows)}
    assert {i: p for i, (p, _) in got.items()} == prints
    expected = classes(prints, 3)
    assert {i: c for i, (_, c) in got.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20


def test_empty_table(spark):
    assert simhash.near_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("skewed", [False, True])
def test_no_pair_is_missed(skewed):
    """The probes of any plan bring together all fingerprints within the distance."""
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    if skewed:  # half of the bits are almost always equal
        prints &= np.uint64((1 << 32) - 1)
    near = prints.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    ones = np.ones((300, 65))
    ones[:, :64] = (prints[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    plan = simhash.plan_search(ones.T @ ones)
    for a, b in zip(prints.tolist(), near.tolist(), strict=True):
        assert any(sum((a ^ b) >> bit & 1 for bit in part) <= threshold for part, threshold in plan)


def test_thresholds_leave_out_a_costly_part():
    costs = [[0, 900, 950, 990, 999], [0, 1, 5, 90, 99], [0, 2, 9, 90, 99]]
    assert simhash.best_thresholds(costs, 1) == (14, [-1, 1, 1])


def test_large_buckets_give_the_same_classes(monkeypatch):
    rng = np.random.default_rng(7)
    prints = np.unique(rng.integers(0, 1 << 10, 90, dtype=np.uint64)).view(np.int64)
    buckets = np.zeros(len(prints), np.int64)

    def joined() -> dict[int, int]:
        a, b = simhash.linked_prints(buckets, prints, 1)
        found = {int(p): int(p) for p in prints}
        for _ in prints:
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                found[x] = found[y] = min(found[x], found[y])
        return found

    monkeypatch.setattr(simhash, "_SMALL", 1000)
    all_pairs = joined()
    monkeypatch.setattr(simhash, "_SMALL", 1)
    assert joined() == all_pairs
