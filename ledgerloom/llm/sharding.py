"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard has several points (virtual nodes) on a ring, and a document belongs to the
first point clockwise from its own place. A shard takes no more than its capacity: what
overflows goes on clockwise to the next shard with room. Capacities add up to the number of
documents, so the counts of any two shards differ by one at most, while most documents stay
where the plain ring puts them when shards come or go.

The ring is cut into cells of equal width. Spark counts the documents of each cell, the
driver fills the shards from the counts of the arcs between ring points, and a document
finds its shard by its rank within its arc.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS = 64  # ring points of a shard
ARC_BITS = 16  # ring points lie on multiples of 2 ** -16 of the ring
CELL_BITS = 4  # an arc unit has 2 ** 4 cells


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """The (place, shard) pairs of all ring points in clockwise order.

    A shard's points depend on its number alone. Of two points at one place the smaller
    shard's counts.
    """
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            taken.setdefault(int.from_bytes(digest, "big") >> (64 - ARC_BITS), shard)
    return sorted(taken.items())


def fill(points: list[tuple[int, int]], arcs: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (arc, first rank, end rank, shard, first slot) that place every document.

    ``arcs`` has the number of documents that each ring point is the first for. All arcs
    fill their own shard first; then what is left goes on by one point at a time.
    """
    total = sum(arcs.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, done = [0] * shards, dict.fromkeys(arcs, 0)
    rows, step = [], 0
    while any(done[arc] < n for arc, n in arcs.items()):
        for arc, n in sorted(arcs.items()):
            shard = points[(arc + step) % len(points)][1]
            if (taken := min(n - done[arc], room[shard] - used[shard])) > 0:
                rows.append((arc, done[arc], done[arc] + taken, shard, used[shard]))
                done[arc] += taken
                used[shard] += taken
        step += 1
    return rows


def assign_shards(docs: DataFrame, shards: int, key_column: str = "doc_id", points: int = POINTS) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it, gapless from 0.

    Shard sizes differ by one row at most. Columns of the two names are replaced, others
    stay. A row whose key is null is placed by its other columns. Rows of one key lie
    together on the ring but may go to several shards.
    """
    spark, places = docs.sparkSession, ring(shards, points)
    place = F.when(F.col(key_column).isNull(), F.xxhash64(F.to_json(F.struct("*")))).otherwise(F.xxhash64(key_column))
    rows = docs.select(F.struct("*").alias("row"), place.alias("place")).select(
        "row", "place", F.shiftrightunsigned("place", 64 - ARC_BITS).alias("unit"),
        F.shiftrightunsigned("place", 64 - ARC_BITS - CELL_BITS).alias("cell"),
    )
    # the first ring point at or after a unit; beyond the last one the ring starts again
    starts = F.array(*(F.lit(p) for p, _ in places))
    arc = F.size(F.filter(starts, lambda p: p < F.col("id"))) % len(places)
    units = spark.range(1 << ARC_BITS).select(F.col("id").alias("unit"), arc.alias("arc"))
    counts = rows.groupBy("unit", "cell").count().join(F.broadcast(units), "unit")
    arcs = {row["arc"]: row["n"] for row in counts.groupBy("arc").agg(F.sum("count").alias("n")).collect()}
    filled = spark.createDataFrame(fill(places, arcs, shards), "at int, first long, end long, shard int, base long")
    before = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("cell", "arc", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", F.col("row")[key_column])) - 1
    ranked = rows.select("row", "cell", rank.alias("rank")).join(offsets, "cell")
    ranked = ranked.select("row", "arc", (F.col("rank") + F.col("offset")).alias("rank"))
    inside = (F.col("arc") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(filled), inside).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")),
        "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"),
    )
