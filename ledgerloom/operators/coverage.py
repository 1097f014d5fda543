"""Committed block ranges, gating and time bounds.

A table covers the union of the closed ranges ``[from_block, to_block]`` recorded for it
in the commit log (``table_name, frequent_type, from_block, to_block, committed_at``).
Rows outside that union are leftovers of failed runs and are never read as data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Committed ranges are met by an equi-join on stretches of so many blocks.
RANGE_BUCKET_BLOCKS = 100_000


def merged_ranges(commits: DataFrame, table: str) -> DataFrame:
    """Disjoint, non-adjacent covered ranges of ``table``: ``from_block, to_block``."""
    rows = commits.where(F.col("table_name") == table).select("from_block", "to_block")
    w = Window.orderBy("from_block", "to_block")
    prior_end = F.max("to_block").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = rows.withColumn(
        "_new", F.when(prior_end.isNull() | (F.col("from_block") > prior_end + 1), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("_island").agg(
        F.min("from_block").alias("from_block"), F.max("to_block").alias("to_block")
    ).drop("_island")


def block_ranges(blocks: DataFrame) -> DataFrame:
    """Ranges ``from_block, to_block`` of distinct block numbers without a gap between them.

    A range ends at the latest where a stretch of ``RANGE_BUCKET_BLOCKS`` does, so no task
    has to order all blocks.
    """
    bucket = F.floor(F.col("block_number") / RANGE_BUCKET_BLOCKS)
    place = F.row_number().over(Window.partitionBy(bucket).orderBy("block_number"))
    return blocks.select("block_number", bucket.alias("_b"), (F.col("block_number") - place).alias("_run")).groupBy("_b", "_run").agg(
        F.min("block_number").alias("from_block"), F.max("block_number").alias("to_block")
    ).drop("_b", "_run")


def common_ranges(commits: DataFrame, table: str, other: str) -> DataFrame:
    """Ranges ``from_block, to_block`` that both tables cover."""
    own = merged_ranges(commits, table)
    return subtract_ranges(own, subtract_ranges(own, merged_ranges(commits, other)))


def subtract_ranges(ranges: DataFrame, covered: DataFrame) -> DataFrame:
    """What of the disjoint ``ranges`` (``from_block, to_block``) the disjoint ``covered`` ones leave open."""
    ends = [
        df.select(F.explode(F.array(
            F.struct(F.col("from_block").alias("at"), F.lit(wanted).alias("wanted"), F.lit(1 - wanted).alias("done")),
            F.struct((F.col("to_block") + 1).alias("at"), F.lit(-wanted).alias("wanted"), F.lit(wanted - 1).alias("done")),
        )).alias("end")).select("end.*")
        for df, wanted in ((ranges, 1), (covered, 0))
    ]
    points = ends[0].union(ends[1]).groupBy("at").agg(F.sum("wanted").alias("wanted"), F.sum("done").alias("done"))
    w = Window.orderBy("at")  # range ends only
    inside = points.select("at", F.lead("at").over(w).alias("next"), *(F.sum(c).over(w).alias(c) for c in ("wanted", "done")))
    return inside.where("wanted > 0 and done = 0").select(F.col("at").alias("from_block"), (F.col("next") - 1).alias("to_block"))


def picker(ranges: DataFrame, stretches: int = 32) -> Callable[[DataFrame], DataFrame]:
    """A filter that keeps the rows whose ``block_number`` lies in one of the ranges.

    The ends of up to ``stretches`` + 1 stretches that hold all ranges are literals, so they
    reach the Parquet scan; what lies between the ranges of a stretch is left out after it.
    """
    low, high = ranges.agg(F.min("from_block"), F.max("to_block")).first()
    ends = []
    if low is not None:
        part = F.floor((F.col("from_block") - low) / ((high - low) // stretches + 1))
        ends = ranges.groupBy(part).agg(F.min("from_block").alias("lo"), F.max("to_block").alias("hi")).select("lo", "hi").collect()
    near = reduce(or_, (F.col("block_number").between(lo, hi) for lo, hi in ends), F.lit(False))
    named = ranges.select(F.lit("picked").alias("table_name"), "from_block", "to_block")
    return lambda df: committed_flag(df.where(near), named, "picked").where("_in").drop("_in")


def committed_flag(df: DataFrame, commits: DataFrame, table: str, column: str = "block_number") -> DataFrame:
    """``df`` with a boolean ``_in``: whether the row's block lies in a committed range.

    Each range is cut into fixed block buckets and met with a left join on the bucket id
    plus the range condition, an equi-join that never degenerates into a nested loop.
    Merged ranges are disjoint, so a row matches at most one range and no row is
    repeated. A NULL block is never inside.
    """
    ranges = merged_ranges(commits, table)
    buckets = ranges.select(
        F.explode(
            F.sequence(
                F.floor(F.col("from_block") / RANGE_BUCKET_BLOCKS).cast("long"),
                F.floor(F.col("to_block") / RANGE_BUCKET_BLOCKS).cast("long"),
            )
        ).alias("_rb"),
        F.col("from_block").alias("_lo"),
        F.col("to_block").alias("_hi"),
    )
    keyed = df.withColumn("_bucket", F.floor(F.col(column) / RANGE_BUCKET_BLOCKS).cast("long"))
    joined = keyed.join(
        buckets,
        (keyed["_bucket"] == buckets["_rb"]) & keyed[column].between(buckets["_lo"], buckets["_hi"]),
        "left",
    )
    return joined.withColumn("_in", F.col("_lo").isNotNull()).drop("_bucket", "_rb", "_lo", "_hi")


def filter_committed(df: DataFrame, commits: DataFrame, table: str, column: str = "block_number") -> DataFrame:
    """Rows of ``df`` whose block lies in a committed range of ``table``.

    The lowest and highest committed block are literals, so they reach the Parquet scan.
    """
    ends = commits.where(F.col("table_name") == table).agg(F.min("from_block"), F.max("to_block")).first()
    df = df.where(F.col(column).between(F.lit(ends[0]), F.lit(ends[1])))
    return committed_flag(df, commits, table, column).where(F.col("_in")).drop("_in")


def filter_uncommitted(df: DataFrame, commits: DataFrame, table: str, column: str = "block_number") -> DataFrame:
    """Rows of ``df`` outside every committed range of ``table`` (failed-run leftovers)."""
    return committed_flag(df, commits, table, column).where(~F.col("_in")).drop("_in")


def covered_block_count(commits: DataFrame, table: str) -> DataFrame:
    """One row, ``blocks``: how many block numbers the committed ranges of ``table`` cover."""
    return merged_ranges(commits, table).agg(
        F.coalesce(F.sum(F.col("to_block") - F.col("from_block") + 1), F.lit(0)).cast("long").alias("blocks")
    )


@dataclass(frozen=True)
class Coverage:
    """The span a table declares: lowest ``from_block`` to highest ``to_block``."""

    lo: int | None
    hi: int | None

    @property
    def empty(self) -> bool:
        return self.lo is None or self.hi is None


def coverage(commits: DataFrame, table: str) -> Coverage:
    """Declared span of ``table`` (both ends NULL when it has no commit)."""
    row = commits.where(F.col("table_name") == table).agg(
        F.min("from_block").alias("lo"), F.max("to_block").alias("hi")
    ).first()
    return Coverage(row["lo"], row["hi"])


def coverage_map(commits: DataFrame) -> dict[str, Coverage]:
    """Declared span of every table, fetched in one small job (commit metadata)."""
    return {r["table_name"]: Coverage(r["from_block"], r["to_block"]) for r in coverage_table(commits).collect()}


def coverage_table(commits: DataFrame) -> DataFrame:
    """Declared span of every table in the commit log."""
    return commits.groupBy("table_name").agg(
        F.min("from_block").alias("from_block"), F.max("to_block").alias("to_block")
    )


def intersect(spans: list[Coverage]) -> Coverage:
    """Intersection of upstream spans; empty when any is empty or they are disjoint."""
    if not spans or any(s.empty for s in spans):
        return Coverage(None, None)
    lo = max(s.lo for s in spans)
    hi = min(s.hi for s in spans)
    return Coverage(lo, hi) if lo <= hi else Coverage(None, None)


def known_block_times(*tables: DataFrame) -> DataFrame:
    """Distinct ``block_number, block_time`` pairs from tables that store both."""
    out = None
    for t in tables:
        part = t.select("block_number", "block_time")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def block_time_bounds(commits: DataFrame, known_blocks: DataFrame) -> DataFrame:
    """Time span of each table's committed block range.

    ``from_time`` is the earliest time of a known block at or above ``from_block`` and
    ``to_time`` the latest at or below ``to_block``, both within the range (NULL when no
    known block lies in it). Blocks meet spans through a range predicate against the
    span table, which holds one row per table and is broadcast.
    """
    spans = coverage_table(commits)
    blocks = known_blocks.groupBy("block_number").agg(
        F.min("block_time").alias("t_min"), F.max("block_time").alias("t_max"))
    # One row per table; the span table has one row per table name and is tiny,
    # so the non-equi join is a broadcast nested loop over a bounded build side.
    joined = blocks.join(
        F.broadcast(spans.select("table_name", F.col("from_block").alias("lo"), F.col("to_block").alias("hi"))),
        (F.col("block_number") >= F.col("lo")) & (F.col("block_number") <= F.col("hi")),
    )
    lo_time = joined.groupBy("table_name").agg(
        F.min("t_min").alias("from_time"),
        F.max("t_max").alias("to_time"),
    )
    return spans.join(lo_time, "table_name", "left").select(
        "table_name", "from_block", "to_block", "from_time", "to_time"
    )
