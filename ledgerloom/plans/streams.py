"""Streaming jobs over the stored tables, run to completion with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.tokens import TOKEN_TRANSFER_COLUMNS
from ledgerloom.plans.refresh import REGISTRY, TOKEN_TRANSFERS, tok_transfer_schema
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import new_run_folder
from ledgerloom.sources.tables import ChainTables, stream_table
from ledgerloom.streaming import blocks as sb
from ledgerloom.streaming import warehouse as sw


def stream_extract_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks extracted by streaming both payload tables to the end, read back."""
    wh = Warehouse.create(spark)
    stream = sb.payload_stream(
        stream_table(spark, folder, "block_payloads", sb.PAYLOAD_BLOCK_SCHEMA),
        stream_table(spark, folder, "receipt_payloads", sb.PAYLOAD_RECEIPT_SCHEMA),
    )
    query = sb.stream_blocks(wh, stream, new_run_folder(spark, "stream-blocks-checkpoint"))
    query.awaitTermination()
    if not wh.exists("blocks"):
        return spark.createDataFrame([], sb.CHAIN_BLOCK_SCHEMA)
    return wh.read("blocks").select(*sb.BLOCK_COLUMNS)


def stream_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Closed UTC hours of block, transaction and log counts from a block stream."""
    wh = Warehouse.create(spark)
    blocks = stream_table(spark, folder, "chain_blocks", sb.CHAIN_BLOCK_SCHEMA)
    query = sb.stream_hourly(wh, blocks, new_run_folder(spark, "stream-hourly-checkpoint"))
    query.awaitTermination()
    if not wh.exists(sb.HOURLY):
        return spark.createDataFrame([], "hour timestamp, blocks bigint, transactions bigint, logs bigint")
    return wh.read(sb.HOURLY).select("hour", "blocks", "transactions", "logs")


def stream_chain_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Token transfers of a warehouse that followed both payload tables to their end.

    Its registry starts from the stored one.
    """
    t, wh = ChainTables(spark, folder), Warehouse.create(spark)
    wh.adopt(REGISTRY, t.token_registry, ())
    stream = sw.payload_stream(
        stream_table(spark, folder, "block_payloads", sb.PAYLOAD_BLOCK_SCHEMA),
        stream_table(spark, folder, "receipt_payloads", sb.PAYLOAD_RECEIPT_SCHEMA),
    )
    sw.stream_warehouse(wh, stream, t.call_replies, new_run_folder(spark, "stream-warehouse-checkpoint")).awaitTermination()
    if not wh.exists(TOKEN_TRANSFERS):
        return spark.createDataFrame([], tok_transfer_schema())
    return wh.read(TOKEN_TRANSFERS).select(*TOKEN_TRANSFER_COLUMNS)
