"""Repair of history that the chain has dropped.

A node that switches to another branch gives a block number a new hash. Transactions and
logs that were extracted before then belong to a block that no longer exists. The latest
fetched block tells the true hash; blocks whose stored rows carry another one are extracted
again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerloom.operators import coverage as cov
from ledgerloom.operators import extract as ex
from ledgerloom.plans.loads import replace_blocks
from ledgerloom.plans.warehouse import Warehouse

TXS, LOGS = "chain_txs", "chain_logs"


def true_hashes(blocks_raw: DataFrame) -> DataFrame:
    """``block_number, true_hash`` of each block's latest fetch; unreadable ones are left out."""
    latest = ex.latest_payload(blocks_raw.select(
        "block_number", "updated_time", F.lower(F.get_json_object("transactions", "$.hash")).alias("true_hash"),
        F.json_object_keys("transactions").isNotNull().alias("valid"),
    ))
    return latest.where("valid and true_hash is not null").select("block_number", "true_hash")


def stale_blocks(wh: Warehouse, blocks_raw: DataFrame) -> DataFrame:
    """Blocks with a stored row of another version: ``block_number, true_hash, old_txs, old_logs``."""
    stored = [
        wh.read(table).groupBy("block_number", F.lower("block_hash").alias("hash")).agg(F.count("*").alias("n")).select("*", F.lit(table).alias("table"))
        for table in (TXS, LOGS)
    ]
    other = ~F.col("hash").eqNullSafe(F.col("true_hash"))
    count = lambda table: F.coalesce(F.sum(F.when(F.col("table") == table, F.col("n"))), F.lit(0)).alias
    return stored[0].union(stored[1]).join(true_hashes(blocks_raw), "block_number").groupBy("block_number", "true_hash").agg(
        F.bool_or(other).alias("stale"), count(TXS)("old_txs"), count(LOGS)("old_logs")
    ).where("stale").drop("stale")


def repairable(stale: DataFrame, blocks_raw: DataFrame, receipts_raw: DataFrame) -> DataFrame:
    """The stale blocks whose latest block and receipts can be read and belong together."""
    fit = ex.fit_block_rows(ex.latest_payload(blocks_raw)).select("block_number")
    receipts = F.from_json("block_receipt", ArrayType(ex.RECEIPT_SCHEMA))
    known = ex.latest_payload(receipts_raw).where(F.json_array_length("block_receipt").isNotNull()).select("block_number", receipts.alias("receipts"))
    one_block = ~F.exists("receipts", lambda r: F.lower(r["blockHash"]) != F.col("true_hash"))
    return stale.join(fit, "block_number", "left_semi").join(known, "block_number").where(F.coalesce(one_block, F.lit(True))).select("block_number")


def repair_reorged(wh: Warehouse, blocks_raw: DataFrame, receipts_raw: DataFrame) -> DataFrame:
    """Extract stale blocks again and replace their transactions and logs.

    Returns ``block_number, true_hash, status, old_txs, old_logs, new_txs, new_logs``. A block
    without fitting receipts, or with a payload that can't be read, keeps its rows and is
    ``waiting``. Each table switches date by date to files written before, so no crash loses
    rows; a crash between the tables leaves the block stale, and the next run repairs it.
    Coverage and all other blocks stay as they are.
    """
    stale = stale_blocks(wh, blocks_raw).checkpoint(eager=True)
    pick = cov.picker(cov.block_ranges(stale))
    blocks, receipts = pick(blocks_raw), pick(receipts_raw)
    repaired = repairable(stale, blocks, receipts).checkpoint(eager=True)
    of_repaired = cov.picker(cov.block_ranges(repaired))
    fresh = {TXS: ex.extract_transactions(of_repaired(blocks), of_repaired(receipts)), LOGS: ex.extract_logs(of_repaired(receipts))}
    counts = []
    for table, rows in fresh.items():
        rows = rows.checkpoint(eager=True)
        replace_blocks(wh, table, repaired, rows)
        counts.append(rows.groupBy("block_number").agg(F.count("*").alias(f"new_{table.removeprefix('chain_')}")))
    done = F.col("done").isNotNull()
    report = reduce(lambda df, new: df.join(new, "block_number", "left"), counts, stale.join(repaired.withColumn("done", F.lit(True)), "block_number", "left"))
    return report.select(
        "block_number", "true_hash", F.when(done, "repaired").otherwise("waiting").alias("status"), "old_txs", "old_logs",
        *(F.when(done, F.coalesce(f"new_{n}", F.lit(0))).otherwise(F.col(f"old_{n}")).alias(f"new_{n}") for n in ("txs", "logs")),
    )
