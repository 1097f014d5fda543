"""Committed-range filters agree with a brute-force membership test for any number of ranges."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.operators import coverage as cov

COMMIT_SCHEMA = "table_name string, frequent_type string, from_block bigint, to_block bigint, committed_at timestamp"
AT = dt.datetime(2025, 9, 20)


def commits_for(spark, ranges):
    return spark.createDataFrame([("t", "block", lo, hi, AT) for lo, hi in ranges], COMMIT_SCHEMA)


def inside(block, ranges):
    return block is not None and any(lo <= block <= hi for lo, hi in ranges)


@pytest.mark.parametrize("count", [3, 296])
def test_filters_match_brute_force(spark, count):
    # Disjoint ranges, some adjacent (merged), some overlapping, one spanning bucket edges.
    ranges = [(i * 1_000, i * 1_000 + 499) for i in range(count)]
    ranges += [(500, 999), (2_200, 2_600), (cov.RANGE_BUCKET_BLOCKS - 10, cov.RANGE_BUCKET_BLOCKS + 10)]
    blocks = [None, -1, 0, 499, 500, 999, 1_000, 2_600, 2_601, count * 1_000 + 5]
    blocks += list(range(0, count * 1_000, 137)) + [499, 499]  # repeated blocks stay repeated
    blocks += [cov.RANGE_BUCKET_BLOCKS - 11, cov.RANGE_BUCKET_BLOCKS, cov.RANGE_BUCKET_BLOCKS + 11]
    df = spark.createDataFrame([(b, i) for i, b in enumerate(blocks)], "block_number bigint, id int")
    commits = commits_for(spark, ranges)

    got_in = sorted(r.id for r in cov.filter_committed(df, commits, "t").collect())
    got_out = sorted(r.id for r in cov.filter_uncommitted(df, commits, "t").collect())
    want_in = sorted(i for i, b in enumerate(blocks) if inside(b, ranges))
    want_out = sorted(i for i, b in enumerate(blocks) if not inside(b, ranges))
    assert got_in == want_in
    assert got_out == want_out


def test_covered_block_count_merges_overlaps(spark):
    commits = commits_for(spark, [(1, 10), (5, 20), (21, 30), (40, 40)])
    assert cov.covered_block_count(commits, "t").first()["blocks"] == 31
    assert cov.covered_block_count(commits, "other").first()["blocks"] == 0
