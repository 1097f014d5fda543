"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from ledgerloom.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def all_repairs(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost, then least letters, over all edits of (initial, must go, truncated)."""
    inserts = ["", "u", "a", "ua", "au"]
    rows = [[("", 4, "D")] + ([] if gone else [(i, 3 * cut, "K"), ("u", 3 + 3 * cut, "R"), ("a", 3 + 3 * cut, "R")]) for i, gone, cut in turns]
    best = (10**9, "")
    for new in product(inserts, repeat=len(turns) + 1):
        for done in product(*rows):
            roles = new[0] + "".join(r + n for (r, _, _), n in zip(done, new[1:], strict=True))
            cost = 3 * sum(map(len, new)) + sum(c for _, c, _ in done)
            if cost <= best[0] and LEGAL.fullmatch(roles):
                audit = "I" * len(new[0]) + "".join(e + "I" * len(n) for (_, _, e), n in zip(done, new[1:], strict=True))
                best = min(best, (cost, audit))
    return best


def test_plans_match_all_edits():
    rng = random.Random(2)
    planner = conversations.Planner()
    for _ in range(250):
        turns = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(4))]
        symbols = "".join("d" if gone else i.upper() if cut else i for i, gone, cut in turns)
        assert planner.plan(symbols) == all_repairs(turns), symbols


def test_long_runs():
    planner = conversations.Planner()
    cost, audit = planner.plan("u" * 1001)  # every second one answers, and one answer is missing
    assert cost == 501 * 3
    assert re.fullmatch("[IKR]+", audit)
    cost, audit = planner.plan("d" * 5000 + "ua")
    assert (cost, audit) == (20000, "D" * 5000 + "KK")


def test_report(spark):
    # Made-up turns: gaps, repeated turns, blank and cut texts, odd roles and nulls.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "user", "and then"), (2, None, "tool", "x."),
        (3, 5, None, None), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r.asDict() for r in conversations.repair_report(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1] == {"conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KKK",
                      "repaired_sha256": digest("system:Be brief.\nuser:Why?\nassistant:So.")}
    # tool "x.", user "Hi.", its copy, user "and then"
    cost, audit = all_repairs([("x", False, False), ("u", False, False), ("u", True, False), ("u", False, True)])
    assert (got[2]["gaps"], got[2]["duplicate"], got[2]["truncated"], got[2]["illegal"]) == (3, 1, 1, 3)
    assert (got[2]["cost"], got[2]["audit"]) == (cost, audit)
    assert (got[3]["blank"], got[3]["cost"], got[3]["audit"], got[3]["repaired_sha256"]) == (1, 4, "D", digest(""))
    assert (got[4]["gaps"], got[4]["cost"], got[4]["audit"], got[4]["repaired_sha256"]) == (0, 0, "", digest(""))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(none, none).collect() == []
