"""Running balances over made-up changes, exact for any size and any cut into stretches."""

from __future__ import annotations

import random

import pytest

from ledgerloom.functions import bigsum
from ledgerloom.plans import statements


@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_running_balances(spark, stretch):
    rng = random.Random(4)
    rows = [("w" + str(i % 2), "t", f"x{i}", rng.randrange(100), i % 3, rng.randrange(-(2**200), 2**200)) for i in range(300)]
    base = 10**bigsum.LIMB_DIGITS
    limbs = lambda v: [str((1 if v >= 0 else -1) * (abs(v) // base**k % base)) for k in range(bigsum.LIMBS)]
    changes = spark.createDataFrame(
        [(*r[:5], *limbs(r[5])) for r in rows],
        "wallet string, asset string, tx_hash string, block_number long, place int, " + ", ".join(f"s{k} string" for k in range(bigsum.LIMBS)),
    ).selectExpr("*", "current_timestamp() AS block_time")
    typed = changes.withColumns({f"s{k}": changes[f"s{k}"].cast("decimal(38,0)") for k in range(bigsum.LIMBS)})
    got = {r.tx_hash: (int(r.change), int(r.balance)) for r in statements.running_balances(typed, stretch).collect()}
    balances = {"w0": 0, "w1": 0}
    for wallet, _, tx, _, _, value in sorted(rows, key=lambda r: (r[3], r[4], r[2])):
        balances[wallet] += value
        assert got[tx] == (value, balances[wallet])
