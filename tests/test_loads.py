"""Incremental loads on a small made-up block table: every schedule gives one result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import coverage as cov
from ledgerloom.plans import loads
from ledgerloom.plans.warehouse import Warehouse

BASE = dt.date(2025, 9, 1)


@pytest.fixture()
def source(spark):
    """Blocks 1..1000 of a made-up chain, 100 blocks per day, with odd rows."""
    rows = [(BASE + dt.timedelta(days=n // 100), n, n % 7, n % 3) for n in range(1, 1001)]
    return spark.createDataFrame(rows, "block_date date, block_number bigint, number_tx int, number_logs int")


def fresh(spark, hi=1000) -> Warehouse:
    wh = Warehouse.create(spark)
    wh.import_commits(spark.createDataFrame(
        [("source", "block", 1, hi, dt.datetime(2025, 9, 20))],
        "table_name string, frequent_type string, from_block bigint, to_block bigint, committed_at timestamp"))
    return wh


def spec_for(source, step=300) -> loads.LoadSpec:
    return loads.LoadSpec("blocks", ("source",), lambda lo, hi: source.where(F.col("block_number").between(lo, hi)),
                          blocks_per_partition=step)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("block_date", "block_number", "number_tx", "number_logs").collect())


def test_range_rules():
    a = cov.Coverage(1001, 1050)
    assert loads.forward_range(cov.intersect([cov.Coverage(1, 1100), cov.Coverage(1, 1050)]),
                               cov.Coverage(1, 1000), 300) == (1001, 1050)
    assert loads.forward_range(a, cov.Coverage(None, None), 300) == (1001, 1050)
    assert loads.forward_range(cov.Coverage(2000, 3000), cov.Coverage(1, 1000), 300) is None
    assert loads.backward_ranges(cov.Coverage(1, 1000), cov.Coverage(None, None), 300) == [(701, 1000)]
    assert loads.backward_ranges(cov.Coverage(1, 1000), cov.Coverage(701, 1000), 300) == [(401, 700)]
    assert loads.backward_ranges(cov.Coverage(1, 1100), cov.Coverage(701, 1000), 300) == [(1001, 1100), (401, 700)]
    assert loads.gate_status(cov.Coverage(1, 1000), cov.Coverage(1, 1000), 300) == ("up_to_date", None, None)
    assert loads.gate_status(cov.Coverage(2000, 3000), cov.Coverage(1, 1000), 300) == ("gap", None, None)


def test_chunked_equals_one_batch_and_resumes(spark, source):
    wh = fresh(spark)
    first = loads.load_chunked(wh, spec_for(source), max_batches=2)
    assert first == [(1, 300), (301, 600)]
    rest = loads.load_chunked(wh, spec_for(source))
    assert rest == [(601, 900), (901, 1000)]
    assert rows_of(wh.read("blocks")) == rows_of(source)
    assert wh.coverage("blocks") == cov.Coverage(1, 1000)

    one = fresh(spark)
    assert loads.load_chunked(one, spec_for(source, step=5000)) == [(1, 1000)]
    assert rows_of(one.read("blocks")) == rows_of(source)


def test_chunked_reads_the_log_once_for_all_that_is_covered(spark, source, monkeypatch):
    wh, reads = fresh(spark, hi=600), []
    known = cov.coverage_map
    monkeypatch.setattr(cov, "coverage_map", lambda commits: reads.append(1) or known(commits))

    def build(lo, hi):
        if lo == 301:  # the source moves on during the run
            wh.commit("source", 601, 1000)
        return source.where(F.col("block_number").between(lo, hi))

    assert loads.load_chunked(wh, loads.LoadSpec("blocks", ("source",), build, blocks_per_partition=100)) == [
        (lo, lo + 99) for lo in range(1, 1000, 100)]
    assert len(reads) == 3
    assert rows_of(wh.read("blocks")) == rows_of(source)


def test_crash_between_write_and_commit_leaves_no_repeats(spark, source):
    wh = fresh(spark)
    loads.load_chunked(wh, spec_for(source), max_batches=1)
    # A failed run wrote the next batch but never committed it.
    wh.append("blocks", source.where(F.col("block_number").between(301, 600)))
    assert wh.read("blocks").count() == 600
    loads.load_chunked(wh, spec_for(source))
    assert rows_of(wh.read("blocks")) == rows_of(source)


def test_backward_runs(spark, source):
    wh = fresh(spark)
    assert loads.load_backward(wh, spec_for(source)) == [(701, 1000)]
    assert loads.load_backward(wh, spec_for(source)) == [(401, 700)]
    got = rows_of(wh.read("blocks"))
    assert got == rows_of(source.where(F.col("block_number") >= 401))
    assert wh.coverage("blocks") == cov.Coverage(401, 1000)


def test_remove_uncommitted_counts_and_drops_empty_partitions(spark, source):
    wh = fresh(spark)
    loads.load_chunked(wh, spec_for(source, step=500), max_batches=1)
    leftovers = source.where(F.col("block_number").between(550, 650))
    wh.append("blocks", leftovers)
    removed, kept = loads.remove_uncommitted(wh, "blocks")
    assert (removed, kept) == (101, 500)
    assert rows_of(wh.read("blocks")) == rows_of(source.where(F.col("block_number") <= 500))
    dates = {r[0] for r in wh.read("blocks").select("block_date").distinct().collect()}
    assert max(dates) == BASE + dt.timedelta(days=5)


def test_repair_range_replaces_only_that_range(spark, source):
    wh = fresh(spark)
    loads.load_chunked(wh, spec_for(source, step=1000))
    # Made-up corrupted rows inside the range, on a date of their own.
    wrong = spark.createDataFrame([(dt.date(2030, 1, 1), 250, 99, 99), (BASE, 260, 99, 99)],
                                  "block_date date, block_number bigint, number_tx int, number_logs int")
    wh.append("blocks", wrong)
    loads.repair_range(wh, "blocks", lambda lo, hi: source.where(F.col("block_number").between(lo, hi)), 200, 299)
    assert rows_of(wh.read("blocks")) == rows_of(source)
    assert wh.coverage("blocks") == cov.Coverage(1, 1000)
    assert dt.date(2030, 1, 1) not in {r[0] for r in wh.read("blocks").select("block_date").distinct().collect()}


def test_retain_partitions_raises_lower_bound(spark, source):
    wh = fresh(spark)
    loads.load_chunked(wh, spec_for(source, step=1000))
    lo = loads.retain_partitions(wh, "blocks", 3)
    kept = wh.read("blocks")
    assert {r[0] for r in kept.select("block_date").distinct().collect()} == {
        BASE + dt.timedelta(days=d) for d in (8, 9, 10)}
    assert lo == 800
    assert wh.coverage("blocks") == cov.Coverage(800, 1000)
    assert loads.retain_partitions(wh, "blocks", -1) == 800
    assert wh.read("blocks").count() == kept.count()
