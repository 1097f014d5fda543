"""Hour and day tables that extend themselves.

A bucket of time belongs in such a table once every upstream covers it fully. Each table's
covered time is recorded in the commit log, in epoch seconds, after its write. A run works
out which complete buckets are not covered yet, later or earlier ones, and computes these
alone, from the blocks of that time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timebuckets import GRAIN_SECONDS
from ledgerloom.operators import coverage as cov
from ledgerloom.plans.rollups import chain_summary, upstream_spans
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.tables import Slice


def complete_time(spans: list, grain: str, from_genesis: bool = False) -> tuple[int, int] | None:
    """First and last second of the buckets that all spans cover fully; None if there are none.

    A span covers a bucket if it starts before the bucket does, as its first second may be
    incomplete, and reaches its end. With ``from_genesis``, a span from block 0 on also
    covers the bucket in which it starts.
    """
    width = GRAIN_SECONDS[grain]
    if not spans or any(s.from_time is None or s.to_time is None for s in spans):
        return None
    low = max(int(s.from_time // width) * width + (0 if from_genesis and s.from_block == 0 else width) for s in spans)
    high = min(int(s.to_time // width) * width for s in spans) - 1
    return (low, high) if low <= high else None


def _start(bucket: str, df: DataFrame) -> Column:
    """Start of a bucket column, a UTC date or a timestamp, in epoch seconds."""
    if df.schema[bucket].dataType.typeName() == "date":
        return F.unix_date(bucket).cast("long") * 86400
    return F.unix_seconds(bucket)


def extend(
    wh: Warehouse, table: str, grain: str, folder: str | Slice, upstreams: list[str], build: Callable[[Slice], DataFrame], bucket: str = "bucket",
    from_genesis: bool = False,
) -> DataFrame:
    """Add the complete buckets that ``table`` does not cover yet; stored ones stay as they are.

    ``build`` computes the rows from a slice of the folder that holds only the new time.
    Rows of a run that stopped before its commit are removed first. Returns the table.
    """
    source = folder if isinstance(folder, Slice) else Slice(folder)
    covered = cov.merged_ranges(wh.commits(), table)
    if wh.exists(table):
        stored = wh.read(table)
        timed = stored.withColumn("_start", _start(bucket, stored))
        if not cov.filter_uncommitted(timed, wh.commits(), table, "_start").isEmpty():
            wh.overwrite(table, cov.filter_committed(timed, wh.commits(), table, "_start").drop("_start"))
    complete = complete_time(upstream_spans(wh.spark, source, upstreams, seconds=True), grain, from_genesis)
    span = wh.spark.createDataFrame([complete] if complete else [], "from_block long, to_block long")
    new = [(r.from_block, r.to_block) for r in cov.subtract_ranges(span, covered).collect()]  # a few intervals
    if new or not wh.exists(table):
        def during(column: Column) -> Column:
            return reduce(or_, (column.between(F.timestamp_seconds(F.lit(lo)), F.timestamp_micros(F.lit(hi * 10**6 + 999_999))) for lo, hi in new), F.lit(False))

        wh.append(table, build(Slice(source.folder, lambda df: df.where(during(F.col("block_time"))), source.tables)), ())
        for lo, hi in new:
            wh.commit(table, lo, hi, frequent_type=grain)
    return wh.read(table)


def extend_summary(wh: Warehouse, grain: str, folder: str | Slice, run: int) -> DataFrame:
    """The chain summary per hour or day, extended; new rows carry the number of the ``run``."""
    table = extend(
        wh, f"chain_summary_{grain}", grain, folder, ["chain_blocks", "chain_txs"],
        lambda part: chain_summary(wh.spark, part, grain).where("blocks > 0").withColumn("run", F.lit(run)),
    )
    return table.select(F.lit(grain).alias("grain"), "bucket", "run", "blocks", "transactions", "logs", "gas_used")
