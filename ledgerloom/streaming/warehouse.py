"""The warehouse kept current as raw blocks and receipts arrive.

Each micro-batch first appends its raw rows to a table of payloads. Then all blocks it
touched are built again from the latest rows there, so it doesn't matter which of block and
receipts comes first, or how late. Their rows replace the former ones in every table.
Running a batch again gives the same tables, so a stop at any point does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import coverage as cov
from ledgerloom.operators import decode as dec
from ledgerloom.operators import extract as ex
from ledgerloom.operators import tokens as tok
from ledgerloom.plans.calls import registry_refresh
from ledgerloom.plans.loads import replace_blocks
from ledgerloom.plans.refresh import DECODED, LOGS, QUARANTINE, REGISTRY, TOKEN_TRANSFERS, TXS
from ledgerloom.plans.warehouse import Warehouse

PAYLOADS = "arrived_payloads"


def payload_stream(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both raw streams as one, with the JSON text in ``payload``."""
    common = ["block_date", "block_number", "block_time", "updated_time", "number_tx"]
    return blocks.select(F.lit("block").alias("kind"), *common, F.lit(None).cast("int").alias("number_logs"), F.col("transactions").alias("payload")).unionByName(
        receipts.select(F.lit("receipts").alias("kind"), *common, "number_logs", F.col("block_receipt").alias("payload"))
    )


def refresh_blocks(wh: Warehouse, touched: DataFrame, call_replies: DataFrame) -> None:
    """Build the ``touched`` blocks again in every table, from all payloads that have arrived."""
    touched = touched.where("block_number is not null").select("block_number").distinct().checkpoint(eager=True)  # used many times
    if touched.isEmpty():
        return
    arrived = cov.picker(cov.block_ranges(touched))(wh.read(PAYLOADS))
    blocks = arrived.where("kind = 'block'").withColumnRenamed("payload", "transactions")
    receipts = arrived.where("kind = 'receipts'").withColumnRenamed("payload", "block_receipt")
    _, bad = ex.split_block_payloads(blocks)
    replace_blocks(wh, QUARANTINE, touched, bad.select("block_date", "block_number", "updated_time", "reason").distinct())

    txs = ex.extract_transactions(blocks, receipts).checkpoint(eager=True)
    logs = ex.extract_logs(receipts).checkpoint(eager=True)
    transfers = dec.decode_event(dec.latest_logs(logs, [dec.ERC20_TRANSFER]), dec.ERC20_TRANSFER).checkpoint(eager=True)
    for table, rows in ((TXS, txs), (LOGS, logs), (DECODED, transfers)):
        replace_blocks(wh, table, touched, rows)

    contracts = transfers.select("contract_address").distinct()
    known = wh.read(REGISTRY).where("name is not null").select(F.lower("contract_address").alias("contract_address"))
    if not contracts.join(known, "contract_address", "left_anti").isEmpty():
        wh.overwrite(REGISTRY, registry_refresh(wh.read(REGISTRY), contracts, call_replies))
    context = txs.withColumn("hash", F.lower("hash"))
    replace_blocks(wh, TOKEN_TRANSFERS, touched, tok.token_transfers(transfers, context, tok.registry_current(wh.read(REGISTRY))))


def stream_warehouse(
    wh: Warehouse, stream: DataFrame, call_replies: DataFrame, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping transactions, logs, transfers, registry and token transfers current.

    ``wh`` has to hold a token registry, which may be empty. ``checkpoint`` is where the
    stream goes on from after a stop.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            wh.append(PAYLOADS, batch)
            refresh_blocks(wh, batch, call_replies)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
