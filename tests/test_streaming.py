"""Streaming jobs equal their batch counterparts, also across restarts and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.timebuckets import utc_hour
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.streaming import blocks as sb

T0 = dt.datetime(2025, 9, 1, 0, 0, 0)


def block_row(n: int, fetched_minutes: int, txs: int):
    t = T0 + dt.timedelta(minutes=25 * n)
    return (t.date(), n, t, T0 + dt.timedelta(days=30, minutes=fetched_minutes), "{}", txs)


def receipt_row(n: int, fetched_minutes: int, logs: int):
    t = T0 + dt.timedelta(minutes=25 * n)
    return (t.date(), n, t, T0 + dt.timedelta(days=30, minutes=fetched_minutes), "[]", 0, logs)


def write_batch(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run_stream(spark, wh, blocks_dir, receipts_dir, checkpoint):
    stream = sb.payload_stream(
        spark.readStream.schema(sb.PAYLOAD_BLOCK_SCHEMA).parquet(blocks_dir),
        spark.readStream.schema(sb.PAYLOAD_RECEIPT_SCHEMA).parquet(receipts_dir),
    )
    sb.stream_blocks(wh, stream, checkpoint).awaitTermination()


def test_stream_hourly_equals_batch(spark, tmp_path):
    folder, checkpoint = str(tmp_path / "chain_blocks"), str(tmp_path / "checkpoint")
    rows = [block_row(n, 0, n % 6)[:3] + (n % 6, n % 4) for n in range(0, 60)]
    rows += rows[10:13]  # repeated rows count once
    spark.createDataFrame(rows, sb.CHAIN_BLOCK_SCHEMA).repartition(3).write.parquet(folder)
    wh = Warehouse.create(spark)
    stream = spark.readStream.schema(sb.CHAIN_BLOCK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    sb.stream_hourly(wh, stream, checkpoint).awaitTermination()
    sb.stream_hourly(wh, stream, checkpoint).awaitTermination()
    assert wh.read(sb.HOURLY).groupBy("hour").count().where("count > 1").count() == 0

    blocks = spark.read.parquet(folder).dropDuplicates(["block_number"])
    bounds = blocks.agg(F.min("block_time").alias("lo"), F.max("block_time").alias("hi")).first()
    hourly = blocks.groupBy(utc_hour("block_time").alias("hour")).agg(
        F.count("*").alias("blocks"), F.sum("number_tx").alias("transactions"), F.sum("number_logs").alias("logs"))
    expected = sorted(
        tuple(r) for r in hourly.where(
            (F.col("hour") > F.lit(bounds["lo"])) & (F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.lit(bounds["hi"]))
        ).collect()
    )
    got = sorted(tuple(r) for r in wh.read(sb.HOURLY).select("hour", "blocks", "transactions", "logs").collect())
    assert got == expected
    assert len(got) > 10
