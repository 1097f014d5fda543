"""Reports over the extracted tables: counts, top-k lists, gaps and fee statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timebuckets import utc_day, utc_hour
from ledgerloom.operators.common import latest_per_key
from ledgerloom.plans.events import decode_erc20_transfers
from ledgerloom.sources.tables import CHAIN_TABLES, ChainTables


def unique_transactions(txs: DataFrame) -> DataFrame:
    """Stored transactions, one per hash (the latest ``updated_time``)."""
    return latest_per_key(txs, ["hash"], [F.col("updated_time").desc()])


def ranked_top(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps ``k`` rows);
    the final numbering runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and block and time bounds of each chain table, repeats included."""
    t = ChainTables(spark, folder)
    parts = [
        t.table(name).agg(
            F.count("*").alias("rows"),
            F.min("block_number").alias("min_block"),
            F.max("block_number").alias("max_block"),
            F.min("block_time").alias("min_time"),
            F.max("block_time").alias("max_time"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name in CHAIN_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and block bounds per stored ``block_date`` of transactions and logs."""
    t = ChainTables(spark, folder)
    parts = []
    for name in ("chain_txs", "chain_logs"):
        parts.append(
            t.table(name).groupBy("block_date").agg(
                F.count("*").alias("rows"),
                F.min("block_number").alias("min_block"),
                F.max("block_number").alias("max_block"),
            ).select(F.lit(name).alias("table_name"), "block_date", "rows", "min_block", "max_block")
        )
    return parts[0].unionByName(parts[1])


def distinct_blocks_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct blocks and distinct logs on each UTC day with a log."""
    logs = ChainTables(spark, folder).chain_logs
    return logs.groupBy(utc_day("block_time").alias("day")).agg(
        F.count_distinct("block_number").alias("blocks"), F.count_distinct("tx_hash", "index").alias("logs")
    )


def block_gaps_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each block's previous block on the same UTC day, and the gap between them.

    The window partitions by day: a day holds a few thousand blocks at most, so no
    window partition grows with the table.
    """
    blocks = ChainTables(spark, folder).chain_blocks.select(
        "block_number", utc_day("block_time").alias("day")
    ).distinct()
    w = Window.partitionBy("day").orderBy("block_number")
    prev = F.lag("block_number").over(w)
    return blocks.select(
        "block_number", "day", prev.alias("prev_block"),
        (F.col("block_number") - prev).alias("gap"),
    )


def multi_transfer_txs(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions carrying two or more decoded token transfers."""
    transfers = decode_erc20_transfers(spark, folder)
    return transfers.groupBy("tx_hash").agg(
        F.min("block_number").alias("block_number"),
        F.count("*").alias("transfers"),
        F.count_distinct("contract_address").alias("tokens"),
    ).where(F.col("transfers") >= 2)


def orphan_and_total_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total decoded transfers and those with no committed transaction, as one row."""
    from ledgerloom.operators.coverage import filter_committed

    t = ChainTables(spark, folder)
    transfers = decode_erc20_transfers(spark, folder)
    tx_keys = filter_committed(t.chain_txs, t.load_commits, "chain_txs").select(
        F.col("block_number").alias("_b"), F.lower("hash").alias("_h")
    ).distinct().withColumn("_found", F.lit(True))
    joined = transfers.join(
        tx_keys, (transfers["block_number"] == tx_keys["_b"]) & (transfers["tx_hash"] == tx_keys["_h"]), "left"
    )
    return joined.agg(
        F.count("*").alias("total_transfers"),
        F.count_if(F.col("_found").isNull()).alias("orphan_transfers"),
    )


def top_tokens_by_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten token contracts with the most transfers (ties by address)."""
    counts = decode_erc20_transfers(spark, folder).groupBy("contract_address").agg(
        F.count("*").alias("transfers")
    )
    top = ranked_top(counts, [F.col("transfers").desc(), F.col("contract_address").asc()], 10)
    return top.select("rank", "contract_address", "transfers")


def top_blocks_by_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten blocks with the most token transfers (ties by block number)."""
    counts = decode_erc20_transfers(spark, folder).groupBy("block_number").agg(
        F.count("*").alias("transfers")
    )
    top = ranked_top(counts, [F.col("transfers").desc(), F.col("block_number").asc()], 10)
    return top.select("rank", "block_number", "transfers")


def top_method_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most called method selectors, with their failed calls."""
    txs = unique_transactions(ChainTables(spark, folder).chain_txs)
    counts = txs.where(F.col("method_id").isNotNull()).groupBy("method_id").agg(
        F.count("*").alias("transactions"), F.count_if(~F.col("success")).alias("failed")
    )
    top = ranked_top(counts, [F.col("transactions").desc(), F.col("method_id").asc()], 10)
    return top.select("rank", "method_id", "transactions", "failed")


def failed_tx_rate_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate of transactions per method selector (NULL is its own group)."""
    txs = unique_transactions(ChainTables(spark, folder).chain_txs)
    return txs.groupBy("method_id").agg(
        F.count("*").alias("transactions"), F.count_if(~F.col("success")).alias("failed")
    ).withColumn("failure_rate", F.col("failed").cast("double") / F.col("transactions"))


def daily_fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, failures, fees and priority tips per UTC day, exact in wei."""
    txs = unique_transactions(ChainTables(spark, folder).chain_txs)
    return txs.groupBy(utc_day("block_time").alias("day")).agg(
        F.count("*").alias("transactions"),
        F.count_if(~F.col("success")).alias("failed"),
        F.sum(F.col("gas_used") * F.col("gas_price")).cast("decimal(38,0)").alias("fees_wei"),
        F.coalesce(
            F.sum(F.col("gas_used") * F.col("priority_fee_per_gas")), F.lit(0)
        ).cast("decimal(38,0)").alias("tips_wei"),
    )


def hourly_fee_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile gas price per UTC hour.

    ``percentile_approx`` keeps a bounded sketch per hour (rank error 1/accuracy), so
    a busy hour never gathers its prices into one task.
    """
    txs = unique_transactions(ChainTables(spark, folder).chain_txs)
    q = F.percentile_approx(F.col("gas_price").cast("double"), [0.5, 0.95], 10000)
    return txs.groupBy(utc_hour("block_time").alias("hour")).agg(
        F.count("*").alias("n"), q.alias("_q")
    ).select("hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_daily_unique_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct senders per UTC day (HyperLogLog++, 1% relative error)."""
    txs = ChainTables(spark, folder).chain_txs
    return txs.groupBy(utc_day("block_time").alias("day")).agg(
        F.approx_count_distinct(F.lower("from"), 0.01).alias("senders")
    )


def address_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First block and time each address sent a transaction, and its transaction count."""
    txs = unique_transactions(ChainTables(spark, folder).chain_txs)
    first = F.min(F.struct("block_number", "block_time"))
    return txs.groupBy(F.lower("from").alias("address")).agg(
        first.alias("_first"), F.count("*").alias("transactions")
    ).select(
        "address",
        F.col("_first.block_number").alias("first_block"),
        F.col("_first.block_time").alias("first_time"),
        "transactions",
    )


def reorged_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks fetched in several versions with different hashes, and the kept version.

    Only the ``hash`` path of each payload is parsed.
    """
    raw = ChainTables(spark, folder).block_payloads
    versions = raw.select(
        "block_number", "updated_time", "number_tx",
        F.lower(F.get_json_object("transactions", "$.hash")).alias("hash"),
    ).where(F.col("hash").isNotNull())
    latest = F.max_by(F.struct("hash", "number_tx"), "updated_time")
    return versions.groupBy("block_number").agg(
        F.count_distinct("hash").alias("versions"), latest.alias("_kept")
    ).where(F.col("versions") >= 2).select(
        "block_number", "versions",
        F.col("_kept.hash").alias("kept_hash"), F.col("_kept.number_tx").alias("kept_tx"),
    )


def range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logs within a closed block range starting 100 blocks into the table.

    The bounds come from the table's smallest block; the range predicate is a literal
    filter that reaches the Parquet scan.
    """
    from ledgerloom.plans.tables_io import scan_range

    logs = ChainTables(spark, folder).chain_logs
    lo = logs.agg(F.min("block_number")).first()[0]
    if lo is None:
        return logs.limit(0)
    return scan_range(logs, lo + 100, lo + 100 + 299)
