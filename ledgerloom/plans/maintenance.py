"""Table writes and upkeep: appends, overwrites, clustered layout, compaction, dev copies,
profiles, lineage and load gating.

Jobs that write create their own warehouse database under the session's checkpoint
root, write there, and return what they wrote read back from the catalog.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import coverage as cov
from ledgerloom.operators import extract as ex
from ledgerloom.operators.common import latest_per_key
from ledgerloom.plans import loads
from ledgerloom.plans.tables_io import clustered, scan_range
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.tables import CHAIN_TABLES, ChainTables

LOG_COLUMNS = [
    "block_date", "block_time", "block_number", "updated_time", "block_hash", "contract_address",
    "topic1", "topic2", "topic3", "topic4", "data", "tx_hash", "index", "tx_index",
]
BLOCK_COLUMNS = ["block_date", "block_number", "block_time", "number_tx", "number_logs"]


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks written in two appends to a date-partitioned table, read back.

    The first write (rows before the median date) creates the table; the second
    appends the rest.
    """
    blocks = ChainTables(spark, folder).chain_blocks
    wh = Warehouse.create(spark)
    median = blocks.select(F.percentile_approx(F.unix_date("block_date"), 0.5).alias("m")).first()["m"]
    first = blocks.where(F.unix_date("block_date") < F.lit(median))
    rest = blocks.where(~(F.unix_date("block_date") < F.lit(median)))
    wh.append("blocks", first)
    wh.append("blocks", rest)
    return wh.read("blocks").select(*BLOCK_COLUMNS)


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """The registry written as stored, then replaced by one row per contract."""
    registry = ChainTables(spark, folder).token_registry
    wh = Warehouse.create(spark)
    wh.append("token_registry", registry, partition_by=())
    latest = latest_per_key(registry, ["contract_address"], [F.col("updated_time").desc()])
    wh.overwrite("token_registry", latest)
    return wh.read("token_registry").select("contract_address", "updated_time", "name", "symbol", "decimals")


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Logs written partitioned by date, in block ranges, sorted on the index columns."""
    logs = ChainTables(spark, folder).chain_logs
    wh = Warehouse.create(spark)
    wh.append("logs", clustered(logs))
    return wh.read("logs").select(*LOG_COLUMNS)


def compact(wh: Warehouse, table: str, max_files: int, target_rows_per_file: int = 1_000_000) -> bool:
    """Rewrite ``table`` into fewer files when it has more than ``max_files``.

    Each date gets its equal share of the files, one at least, and each file one stretch
    of blocks, so the work is spread over as many tasks as there are files; rows are
    unchanged. Returns whether a rewrite happened.
    """
    if wh.file_count(table) <= max_files:
        return False
    df = wh.read(table)
    parts = wh.partition_columns(table)
    by_block = "block_number" in df.columns
    low, high = (F.min("block_number"), F.max("block_number")) if by_block else (F.lit(0), F.lit(0))
    stats = df.agg(F.count("*").alias("n"), low.alias("low"), high.alias("high")).first()
    dates = max(1, df.select(*parts).distinct().count()) if parts else 1
    share = max(1, min(math.ceil(stats["n"] / target_rows_per_file / dates), max_files // dates))
    width = max(1, math.ceil(((stats["high"] or 0) - (stats["low"] or 0) + 1) / (dates * share)))
    stretch = F.floor(F.col("block_number") / width) % share if by_block else F.lit(0)
    order = [*parts, "block_number"] if by_block else parts
    dealt = df.repartition(dates * share, *parts, stretch)
    wh.overwrite_partitions(table, dealt.sortWithinPartitions(*order) if order else dealt)
    return True


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Logs stored as written, compacted once they exceed 200 files, read back."""
    logs = ChainTables(spark, folder).chain_logs
    wh = Warehouse.create(spark)
    wh.append("logs", logs)
    compact(wh, "logs", max_files=200)
    return wh.read("logs").select(*LOG_COLUMNS)


def copy_table(wh: Warehouse, source: str, target: str, limit: int | None = None) -> None:
    """A development copy of ``source`` under ``target``, same partitioning; the source
    is only read. ``limit`` bounds the copy for quick trials (None copies everything)."""
    df = wh.read(source)
    if limit is not None:
        df = df.limit(limit)
    wh.append(target, df, tuple(wh.partition_columns(source)))


def insert_rows(wh: Warehouse, target: str, rows: DataFrame, overwrite: bool = False) -> None:
    """Insert rows into a table by column name, adding to or replacing its contents."""
    if overwrite:
        wh.overwrite(target, rows)
    else:
        wh.append(target, rows)


def table_copy(spark: SparkSession, folder: str) -> DataFrame:
    """A full development copy of the transactions table, read back."""
    txs = ChainTables(spark, folder).chain_txs
    wh = Warehouse.create(spark)
    wh.append("chain_txs", txs)
    copy_table(wh, "chain_txs", "chain_txs_dev")
    return wh.read("chain_txs_dev").select(*txs.columns)


def table_insert(spark: SparkSession, folder: str) -> DataFrame:
    """A development blocks table with the empty blocks inserted a second time."""
    blocks = ChainTables(spark, folder).chain_blocks
    wh = Warehouse.create(spark)
    wh.append("chain_blocks", blocks)
    copy_table(wh, "chain_blocks", "chain_blocks_dev")
    insert_rows(wh, "chain_blocks_dev", blocks.where(F.col("number_tx") == 0))
    return wh.read("chain_blocks_dev").select(*BLOCK_COLUMNS)


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per-column type, NULL count and exact distinct count of one table, one scan.

    Each column's distinct values are counted by its own grouping, so no single task
    gathers a column's values.
    """
    total = df.agg(
        F.count("*").alias("row_count"),
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    stack = ", ".join(f"'{c}', '{df.schema[c].dataType.simpleString()}', _null_{i}" for i, c in enumerate(df.columns))
    nulls = total.selectExpr(
        "row_count", "min_block", "max_block",
        f"stack({len(df.columns)}, {stack}) as (column_name, data_type, null_count)",
    )
    # Distinct counts: one narrow projection per column, unioned, then one grouping.
    # Values are keyed by their SHA-256, so raw payload text never crosses the shuffle.
    def key(c: str) -> Column:
        return F.unhex(F.sha2(F.col(c).cast("string"), 256))

    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(c).alias("column_name"), key(c).alias("_v")).where(F.col("_v").isNotNull())
         for c in df.columns],
    )
    distinct = tagged.distinct().groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    return nulls.join(distinct, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "row_count",
        F.col("null_count").cast("long"), F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_block", "max_block",
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, declared and actual block range, and per-column profile of each chain table."""
    t = ChainTables(spark, folder)
    spans = cov.coverage_table(t.load_commits).select(
        "table_name", F.col("from_block").alias("declared_from"), F.col("to_block").alias("declared_to")
    )
    profiles = reduce(lambda a, b: a.unionByName(b), [column_profile(t.table(n), n) for n in CHAIN_TABLES])
    return profiles.join(F.broadcast(spans), "table_name", "left").select(
        "table_name", "column_name", "data_type", "row_count", "null_count", "distinct_count",
        "min_block", "max_block", "declared_from", "declared_to",
    )


# Declared model edges (upstream -> downstream) of the chain warehouse.
LINEAGE_EDGES = [
    ("block_payloads", "receipt_payloads"),
    ("block_payloads", "chain_blocks"),
    ("receipt_payloads", "chain_blocks"),
    ("block_payloads", "chain_txs"),
    ("receipt_payloads", "chain_txs"),
    ("receipt_payloads", "chain_logs"),
    ("chain_logs", "decoded_transfers"),
    ("decoded_transfers", "token_registry"),
    ("chain_txs", "token_transfers"),
    ("decoded_transfers", "token_transfers"),
    ("token_registry", "token_transfers"),
]
STORED_TABLES = ["block_payloads", "receipt_payloads", "chain_blocks", "chain_txs", "chain_logs", "token_registry"]


def lineage(edges: DataFrame, stored: DataFrame) -> DataFrame:
    """Upstreams, downstreams, root/leaf flags and status of every table in ``edges``.

    ``edges`` has ``upstream, downstream``; ``stored`` has ``table_name`` of tables that
    exist. Both are model metadata, so the groupings stay small.
    """
    ups = edges.groupBy(F.col("downstream").alias("table_name")).agg(
        F.array_sort(F.collect_set("upstream")).alias("upstreams"))
    downs = edges.groupBy(F.col("upstream").alias("table_name")).agg(
        F.array_sort(F.collect_set("downstream")).alias("downstreams"))
    names = edges.select(F.col("upstream").alias("table_name")).union(edges.select("downstream")).distinct()
    empty = F.array().cast("array<string>")
    out = names.join(ups, "table_name", "left").join(downs, "table_name", "left").join(
        stored.select("table_name", F.lit(True).alias("_stored")).distinct(), "table_name", "left")
    return out.select(
        "table_name",
        F.coalesce("upstreams", empty).alias("upstreams"),
        F.coalesce("downstreams", empty).alias("downstreams"),
        F.col("upstreams").isNull().alias("is_root"),
        F.col("downstreams").isNull().alias("is_leaf"),
        F.when(F.col("_stored"), F.lit("existing")).otherwise(F.lit("new")).alias("status"),
    )


def lineage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage of the chain warehouse's models and which of their tables exist.

    A table exists when it is stored in the folder: it has commits in the load log, or
    it is the registry, which is stored whole.
    """
    t = ChainTables(spark, folder)
    edges = spark.createDataFrame(LINEAGE_EDGES, "upstream string, downstream string")
    committed = t.load_commits.select("table_name").distinct()
    registry = t.token_registry.select(F.lit("token_registry").alias("table_name")).distinct()
    stored = committed.unionByName(registry).where(F.col("table_name").isin(STORED_TABLES))
    return lineage(edges, stored)


# Extracted tables and the upstreams each one reads.
EXTRACT_UPSTREAMS = {
    "chain_blocks": ("block_payloads", "receipt_payloads"),
    "chain_txs": ("block_payloads", "receipt_payloads"),
    "chain_logs": ("receipt_payloads",),
}


def load_gated_range(spark: SparkSession, folder: str) -> DataFrame:
    """For each extracted table, the next forward range every upstream covers, or why
    none can be loaded (``up_to_date`` or ``gap``)."""
    commits = ChainTables(spark, folder).load_commits
    spans = cov.coverage_table(commits)
    outputs = spark.createDataFrame(
        [(o, u) for o, ups in EXTRACT_UPSTREAMS.items() for u in ups], "table_name string, upstream string"
    )
    up = outputs.join(spans.withColumnRenamed("table_name", "upstream"), "upstream", "left").groupBy("table_name").agg(
        F.max("from_block").alias("a_lo"), F.min("to_block").alias("a_hi"),
        F.count_if(F.col("from_block").isNull()).alias("_missing"),
    )
    a_empty = (F.col("_missing") > 0) | (F.col("a_lo") > F.col("a_hi"))
    own = spans.select("table_name", F.col("from_block").alias("o_lo"), F.col("to_block").alias("o_hi"))
    j = up.join(own, "table_name", "left")
    step = 300
    lo = F.when(F.col("o_hi").isNull(), F.col("a_lo")).otherwise(F.col("o_hi") + 1)
    hi = F.when(F.col("o_hi").isNull(), F.least(F.col("a_lo") + step - 1, F.col("a_hi"))).otherwise(
        F.least(F.col("o_hi") + step, F.col("a_hi")))
    status = (
        F.when(a_empty | (F.col("o_hi") >= F.col("a_hi")), F.lit("up_to_date"))
        .when(F.col("o_hi") + 1 < F.col("a_lo"), F.lit("gap"))
        .when(lo > hi, F.lit("up_to_date"))
        .otherwise(F.lit("load"))
    )
    return j.select(
        "table_name", status.alias("status"),
        F.when(status == "load", lo).cast("long").alias("from_block"),
        F.when(status == "load", hi).cast("long").alias("to_block"),
    )


def blocks_builder(blocks_raw: DataFrame, receipts_raw: DataFrame):
    """Builder of extracted block rows for a block range (reads only that range)."""
    def build(lo: int, hi: int) -> DataFrame:
        return ex.extract_blocks(scan_range(blocks_raw, lo, hi), scan_range(receipts_raw, lo, hi))
    return build


def load_backward(spark: SparkSession, folder: str) -> DataFrame:
    """A new blocks table built backward over two runs: head first, then history."""
    t = ChainTables(spark, folder)
    wh = Warehouse.create(spark)
    wh.import_commits(t.load_commits.where(F.col("table_name").isin("block_payloads", "receipt_payloads")))
    spec = loads.LoadSpec(
        output="blocks", upstreams=("block_payloads", "receipt_payloads"),
        build=blocks_builder(t.block_payloads, t.receipt_payloads),
    )
    loads.load_backward(wh, spec)
    loads.load_backward(wh, spec)
    if not wh.exists("blocks"):
        return ex.extract_blocks(t.block_payloads, t.receipt_payloads).limit(0)
    return wh.read("blocks").select(*BLOCK_COLUMNS)
