"""Incremental block-range loads: gating, forward, backward, chunked, repair, retention.

A load spec names an output table, its upstream tables and a builder that returns the
output rows for a closed block range. ``A`` is the intersection of the upstreams'
coverage, clipped to the spec's start and end; ``O`` is the output's coverage.

======== ============================== ===========================================
mode     output empty                   output exists
======== ============================== ===========================================
forward  ``[A.lo, min(A.lo+step-1, A.hi)]`` ``[O.hi+1, min(O.hi+step, A.hi)]``
backward ``[max(A.hi-step+1, A.lo), A.hi]`` the forward range, then
                                        ``[max(O.lo-step, A.lo), O.lo-1]``
======== ============================== ===========================================

Empty ranges are skipped and a range starting below ``A.lo`` is never loaded, so
coverage stays one contiguous interval. Each batch is: remove uncommitted leftovers,
write, then record the commit. A crash between write and commit leaves rows outside
coverage, which the next run removes first, so reruns never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import coverage as cov
from ledgerloom.plans.tables_io import scan_range
from ledgerloom.plans.warehouse import Warehouse

Builder = Callable[[int, int], DataFrame]


@dataclass(frozen=True)
class LoadSpec:
    """How one block-grain output table is loaded."""

    output: str
    upstreams: tuple[str, ...]
    build: Builder
    blocks_per_partition: int = 300
    partitions_per_iteration: int = 1
    start: int = 0
    end: int = -1
    partition_by: tuple[str, ...] = ("block_date",)
    frequent_type: str = "block"
    time_grain_upstreams: tuple[str, ...] = field(default=())
    stored: Callable[[], DataFrame] | None = None  # the blocks to load, see ``batches``

    @property
    def step(self) -> int:
        return self.blocks_per_partition * self.partitions_per_iteration


def gated_span(
    commits: DataFrame | dict[str, cov.Coverage], upstreams: Sequence[str], start: int = 0, end: int = -1
) -> cov.Coverage:
    """``A``: what every upstream covers, clipped to ``[start, end]`` (-1: no limit).

    ``commits`` is the commit log or a span map from :func:`coverage_map`.
    """
    spans = commits if isinstance(commits, dict) else cov.coverage_map(commits)
    a = cov.intersect([spans.get(u, cov.Coverage(None, None)) for u in upstreams])
    if a.empty:
        return a
    lo = max(a.lo, start) if start >= 0 else a.lo
    hi = min(a.hi, end) if end >= 0 else a.hi
    return cov.Coverage(lo, hi) if lo <= hi else cov.Coverage(None, None)


def forward_range(a: cov.Coverage, o: cov.Coverage, step: int) -> tuple[int, int] | None:
    """The next forward batch, or None when there is nothing (or a gap) to load."""
    if a.empty:
        return None
    if o.empty:
        lo, hi = a.lo, min(a.lo + step - 1, a.hi)
    else:
        lo, hi = o.hi + 1, min(o.hi + step, a.hi)
    if lo > hi or lo < a.lo:
        return None
    return lo, hi


def backward_ranges(a: cov.Coverage, o: cov.Coverage, step: int) -> list[tuple[int, int]]:
    """Batches of one backward run: new blocks first, then older history."""
    if a.empty:
        return []
    if o.empty:
        return [(max(a.hi - step + 1, a.lo), a.hi)]
    out = []
    fwd = forward_range(a, o, step)
    if fwd:
        out.append(fwd)
    lo, hi = max(o.lo - step, a.lo), o.lo - 1
    if lo <= hi:
        out.append((lo, hi))
    return out


def gate_status(a: cov.Coverage, o: cov.Coverage, step: int) -> tuple[str, int | None, int | None]:
    """``('up_to_date'|'gap'|'load', from, to)`` for a forward load."""
    if a.empty or (not o.empty and o.hi >= a.hi):
        return "up_to_date", None, None
    if not o.empty and o.hi + 1 < a.lo:
        return "gap", None, None
    rng = forward_range(a, o, step)
    if rng is None:
        return "up_to_date", None, None
    return "load", rng[0], rng[1]


def remove_uncommitted(wh: Warehouse, table: str, date_column: str = "block_date") -> tuple[int, int]:
    """Delete rows outside the table's committed ranges; returns ``(removed, kept)``.

    Leftovers are younger than the last commit, so only files written since then (and up to
    an hour before, as clocks differ) are read and counted. Only date partitions holding
    uncommitted rows are rewritten (with their committed rows); partitions left empty are
    dropped. Coverage is unchanged.
    """
    if not wh.exists(table):
        return 0, 0
    df = wh.read(table)
    if "block_number" not in df.columns or date_column not in df.columns:
        return 0, df.count()
    last = wh.commits().where(F.col("table_name") == table).agg(F.max("committed_at") - F.expr("INTERVAL 1 HOUR")).first()[0]
    recent = df if last is None else df.where(F.col("_metadata.file_modification_time") >= F.lit(last))
    flagged = cov.committed_flag(recent, wh.commits(), table)
    stats = flagged.groupBy(date_column).agg(
        F.count_if(~F.col("_in")).alias("_out"), F.count_if(F.col("_in")).alias("_kept")
    ).collect()
    removed = sum(r["_out"] for r in stats)
    kept = sum(r["_kept"] for r in stats)
    affected = [r[date_column] for r in stats if r["_out"] > 0]
    if affected:
        keep = cov.filter_committed(df.where(F.col(date_column).isin([d for d in affected if d]) | F.col(date_column).isNull()), wh.commits(), table)
        wh.replace_rows(table, keep, affected, date_column)
    return removed, kept


def load_batch(wh: Warehouse, spec: LoadSpec, lo: int, hi: int) -> None:
    """Write the rows of ``[lo, hi]`` then record the commit.

    Block-grain rows outside the range are dropped; other outputs (a registry, say)
    are written as built.
    """
    rows = spec.build(lo, hi)
    if "block_number" in rows.columns:
        rows = scan_range(rows, lo, hi)
    wh.append(spec.output, rows, spec.partition_by)
    wh.commit(spec.output, lo, hi, spec.frequent_type)


def _check_grain(spec: LoadSpec) -> None:
    if spec.frequent_type == "block" and spec.time_grain_upstreams:
        raise ValueError(f"block-grain table {spec.output} cannot read time-grain upstreams")


def load_forward(wh: Warehouse, spec: LoadSpec) -> tuple[int, int] | None:
    """One forward batch; returns the loaded range or None."""
    _check_grain(spec)
    remove_uncommitted(wh, spec.output)
    spans = cov.coverage_map(wh.commits())
    a = gated_span(spans, spec.upstreams, spec.start, spec.end)
    rng = forward_range(a, spans.get(spec.output, cov.Coverage(None, None)), spec.step)
    if rng:
        load_batch(wh, spec, *rng)
    return rng


def load_backward(wh: Warehouse, spec: LoadSpec) -> list[tuple[int, int]]:
    """One backward run (head first, then history); returns the loaded ranges."""
    _check_grain(spec)
    remove_uncommitted(wh, spec.output)
    spans = cov.coverage_map(wh.commits())
    a = gated_span(spans, spec.upstreams, spec.start, spec.end)
    ranges = backward_ranges(a, spans.get(spec.output, cov.Coverage(None, None)), spec.step)
    for lo, hi in ranges:
        load_batch(wh, spec, lo, hi)
    return ranges


def batches(spec: LoadSpec, lo: int, hi: int) -> list[tuple[int, int]]:
    """``[lo, hi]`` cut into the ranges of its batches, in order.

    A range has ``spec.step`` block numbers. If the spec names the ``stored`` blocks (rows with
    a ``block_number``), those are counted instead: ranges next to each other become one as long
    as it holds no more than ``spec.step`` blocks. So the number of batches grows with the blocks
    that there are, also where their numbers lie far apart.
    """
    starts = range(lo, hi + 1, spec.step)
    if spec.stored:
        place = F.floor((F.col("block_number") - lo) / spec.step).alias("place")
        counts = scan_range(spec.stored(), lo, hi).groupBy(place).agg(F.count_distinct("block_number").alias("n"))
        starts, held = [lo], 0
        for at, n in counts.orderBy("place").collect():
            if held and held + n > spec.step:
                starts.append(lo + at * spec.step)
                held = 0
            held += n
    return list(zip(starts, [*(s - 1 for s in starts[1:]), hi], strict=True))


def load_chunked(wh: Warehouse, spec: LoadSpec, max_batches: int | None = None) -> list[tuple[int, int]]:
    """Forward batches until the output reaches what its upstreams cover.

    Each batch commits before the next begins, so stopping after any batch and calling
    again resumes from the last commit. The commit log grows by a file with each batch, so
    it is read again only when all that was covered is loaded.
    """
    _check_grain(spec)
    remove_uncommitted(wh, spec.output)
    loaded = []
    while max_batches is None or len(loaded) < max_batches:
        spans = cov.coverage_map(wh.commits())
        a = gated_span(spans, spec.upstreams, spec.start, spec.end)
        rest = forward_range(a, spans.get(spec.output, cov.Coverage(None, None)), (a.hi or 0) + 1)
        if rest is None:
            break
        for lo, hi in batches(spec, *rest)[: None if max_batches is None else max_batches - len(loaded)]:
            load_batch(wh, spec, lo, hi)
            loaded.append((lo, hi))
    return loaded


def repair_range(wh: Warehouse, table: str, build: Builder, lo: int, hi: int, date_column: str = "block_date") -> None:
    """Recompute ``[lo, hi]`` of ``table`` in place; other rows and coverage unchanged.

    Affected date partitions are rewritten with their rows outside the range plus the
    rebuilt rows; partitions the repair empties are dropped.
    """
    current = wh.read(table)
    fresh = scan_range(build(lo, hi), lo, hi).select(*wh.columns(table))
    old_dates = {r[0] for r in scan_range(current, lo, hi).select(date_column).distinct().collect()}
    new_dates = {r[0] for r in fresh.select(date_column).distinct().collect()}
    affected = sorted(old_dates | new_dates)
    kept = current.where(F.col(date_column).isin(affected) & ~F.col("block_number").between(lo, hi))
    wh.replace_rows(table, kept.unionByName(fresh), affected, date_column)


def replace_blocks(wh: Warehouse, table: str, blocks: DataFrame, fresh: DataFrame, date_column: str = "block_date") -> None:
    """Make ``fresh`` the only rows of the given ``blocks`` (``block_number``) in a table.

    Blocks that the table doesn't hold yet are appended. Otherwise the dates concerned are
    written anew, each switching to its new files in one step.
    """
    if wh.exists(table):
        current = wh.read(table)
        pick = cov.picker(cov.block_ranges(blocks))
        dates = {r[0] for r in pick(current).select(date_column).distinct().collect()}
        if dates:
            dates |= {r[0] for r in fresh.select(date_column).distinct().collect()}
            concerned = current.where(F.col(date_column).isin([d for d in dates if d]) | F.col(date_column).isNull())
            kept = concerned.join(blocks, "block_number", "left_anti").select(*current.columns)
            wh.replace_rows(table, kept.unionByName(fresh.select(*current.columns)), sorted(dates, key=str), date_column)
            return
    wh.append(table, fresh, (date_column,))


def retain_partitions(wh: Warehouse, table: str, keep: int, date_column: str = "block_date") -> int | None:
    """Keep the newest ``keep`` date partitions (-1 keeps all) and raise the covered lower
    bound to the smallest kept block. Returns the new lower bound."""
    df = wh.read(table)
    if keep < 0:
        return df.agg(F.min("block_number")).first()[0]
    dates = [r[0] for r in df.select(date_column).distinct().orderBy(F.col(date_column).desc()).collect()]
    lo = df.where(F.col(date_column).isin(dates[:keep])).agg(F.min("block_number")).first()[0]
    if lo is not None:
        wh.set_lower_bound(table, lo)  # first, so that no dropped block ever counts as covered
    wh.drop_partitions(table, date_column, dates[keep:])
    return lo
