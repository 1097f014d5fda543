"""Groups of rows that may belong together: tasks of bounded size, and connected classes."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import new_run_folder


class RunFolder:
    """Tables of one run in the shared folder; reading them back cuts the lineage."""

    def __init__(self, df: DataFrame, label: str):
        self.spark, self.path, self.n = df.sparkSession, new_run_folder(df.sparkSession, label), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        df.write.parquet(path := f"{self.path}/{self.n}")
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_only(self, df: DataFrame) -> DataFrame:
        """The last table of the run; those before it, all made by ``keep``, are removed."""
        made, last = self.n, self.keep(df)
        jvm = self.spark.sparkContext._jvm
        for k in range(1, made + 1):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{k}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return last


def components(links: DataFrame, folder: RunFolder) -> DataFrame:
    """For every id in ``links`` (a, b), the smallest id that links lead to, as (id, class).

    Every id takes the smallest label around it, then the label of that label, until
    nothing changes; the number of steps grows with the logarithm of the longest chain.
    """
    both = folder.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = folder.keep(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("class")))
    while True:
        around = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("class").alias("near"))
        nearer = labels.join(around, labels["id"] == around["a"]).select("id", "class", F.least("class", "near").alias("near"))
        ahead = labels.select(F.col("id").alias("near"), F.col("class").alias("far"))
        step = folder.keep(nearer.join(ahead, "near").select("id", F.least("near", "far").alias("class"), (F.col("class") != F.least("near", "far")).alias("moved")))
        labels = step.select("id", "class")
        if step.where("moved").isEmpty():
            return labels


def deal(members: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Members with a column ``unit``: rows of one unit are to be compared in one task.

    Small groups share a unit, about ``limit`` in total weight. A larger group is cut into
    blocks of that weight, and each two blocks form a unit, so every two members of a group
    meet somewhere. Groups of one row are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n"), F.sum(weight).alias("_weight")).where("_n > 1")
    total = sizes.agg(F.sum("_weight")).first()[0] or 0
    blocks = F.ceil(F.col("_weight") / limit).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda b: b != F.col("_own"))
    placed = members.join(sizes.select(group, blocks.alias("_blocks")), group).withColumn("_own", own)
    placed = placed.withColumn("_other", F.explode(F.when(F.col("_blocks") > 1, others).otherwise(F.array(F.lit(0)))))
    shared = F.pmod(F.xxhash64(group), F.lit(total // limit + 1))
    alone = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return placed.withColumn("unit", F.when(F.col("_blocks") > 1, alone).otherwise(shared)).drop("_blocks", "_own", "_other")


def spread(order: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, root) that join all members that ``near`` leads to from each other.

    ``near`` tells which of the given members are linked to one. Whoever is found drops out
    of later comparisons, and members early in ``order`` go first; so a group around a
    common source takes a few steps, not one for each pair.
    """
    rank = np.empty(int(order.max()) + 1, dtype=np.int64)
    rank[order] = np.arange(len(order))
    found, roots, rest = [], [], order
    while len(rest):
        root, rest = int(rest[0]), rest[1:]
        ahead = [int(rank[root])]
        while ahead and len(rest):
            linked = near(int(order[heapq.heappop(ahead)]), rest)
            if linked.any():
                new, rest = rest[linked], rest[~linked]
                found.append(new)
                roots.append(np.full(len(new), root))
                for r in rank[new].tolist():
                    heapq.heappush(ahead, r)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *roots])
