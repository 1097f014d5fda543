"""Approximate aggregates stay within their stated error of a brute-force exact answer."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import analytics


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_fee_percentiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/chain_txs.parquet").select(
        "hash", "updated_time", "block_time", F.col("gas_price").cast("double").alias("p")).collect()
    latest = {}
    for r in rows:
        if r.hash not in latest or (r.updated_time or dt.datetime.min) > (latest[r.hash].updated_time or dt.datetime.min):
            latest[r.hash] = r
    prices = defaultdict(list)
    for r in latest.values():
        if r.block_time is not None:
            prices[_utc(r.block_time).replace(minute=0, second=0, microsecond=0)].append(r.p)

    got = {_utc(r.hour): r for r in analytics.hourly_fee_percentiles(spark, folder).collect() if r.hour is not None}
    assert set(got) == set(prices)
    for hour, values in prices.items():
        ordered = sorted(v for v in values if v is not None)
        n = got[hour].n
        assert n == len(values)
        for q, v in ((0.5, got[hour].p50), (0.95, got[hour].p95)):
            lo = bisect.bisect_left(ordered, v) + 1
            hi = bisect.bisect_right(ordered, v)
            assert lo <= hi, f"{v} is not a price of {hour}"
            best = min(abs(r / n - q) for r in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 + 1 / n, (hour, q, v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_daily_unique_senders_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/chain_txs.parquet").select("block_time", "from").collect()
    exact = defaultdict(set)
    for r in rows:
        if r.block_time is not None:
            exact[_utc(r.block_time).date()].add(r["from"].lower() if r["from"] is not None else None)
    got = {r.day: r.senders for r in analytics.approx_daily_unique_senders(spark, folder).collect() if r.day is not None}
    assert set(got) == set(exact)
    for day, senders in exact.items():
        want = len(senders - {None})
        assert abs(got[day] - want) <= 0.05 * want, (day, got[day], want)
