"""Structured Streaming forms of block extraction and the hourly rollup.

``stream_blocks`` keeps the blocks table current as raw payloads arrive. Both payload
tables are read as one stream (projected to a common shape and unioned). Each
micro-batch upserts the latest fetch per block into a small head table, then rebuilds
the touched blocks and rewrites only their date partitions. Upserts keep the latest
``updated_time``, so replaying a micro-batch or restarting from the checkpoint yields
the same table.

``stream_hourly`` rolls blocks up per UTC hour: an hour is published once a block
before it and a block at or after its end have been seen, exactly as the batch rollup
withholds partial first and last hours, whatever order the blocks arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.common import latest_per_key
from ledgerloom.plans.warehouse import Warehouse

HEADS = "payload_heads"
HEAD_BUCKET_BLOCKS = 10_000
BLOCK_COLUMNS = ["block_date", "block_number", "block_time", "number_tx", "number_logs"]


PAYLOAD_BLOCK_SCHEMA = (
    "block_date date, block_number bigint, block_time timestamp, updated_time timestamp, "
    "transactions string, number_tx int"
)
PAYLOAD_RECEIPT_SCHEMA = (
    "block_date date, block_number bigint, block_time timestamp, updated_time timestamp, "
    "block_receipt string, number_tx int, number_logs int"
)
CHAIN_BLOCK_SCHEMA = "block_date date, block_number bigint, block_time timestamp, number_tx int, number_logs int"


def payload_stream(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both raw payload streams as one stream of ``kind, block_number, ...`` rows.

    Only narrow columns are kept: payload text never enters the stream state.
    """
    b = blocks.select(
        F.lit("block").alias("kind"), "block_number", "block_date", "block_time", "updated_time",
        "number_tx", F.lit(None).cast("int").alias("number_logs"),
    )
    r = receipts.select(
        F.lit("receipt").alias("kind"), "block_number", "block_date", "block_time", "updated_time",
        F.lit(None).cast("int").alias("number_tx"), "number_logs",
    )
    return b.unionByName(r)


def _bucket(col: str = "block_number"):
    return F.floor(F.col(col) / HEAD_BUCKET_BLOCKS).cast("long")


def upsert_heads(wh: Warehouse, batch: DataFrame) -> None:
    """Merge a batch into the head table: the latest fetch per (kind, block)."""
    rows = batch.withColumn("bucket", _bucket())
    if not wh.exists(HEADS):
        latest = latest_per_key(rows, ["kind", "block_number"], [F.col("updated_time").desc()])
        wh.append(HEADS, latest, partition_by=("bucket",))
        return
    buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
    current = wh.read(HEADS).where(F.col("bucket").isin(buckets))
    merged = latest_per_key(
        current.unionByName(rows.select(*current.columns)),
        ["kind", "block_number"], [F.col("updated_time").desc()],
    )
    wh.overwrite_partitions(HEADS, merged)


def rebuild_blocks(wh: Warehouse, output: str, touched: DataFrame) -> None:
    """Recompute the blocks of ``touched`` block numbers from the head table and write
    them over their previous versions (other blocks untouched)."""
    keys = touched.select("block_number").distinct()
    heads = wh.read(HEADS).join(keys, "block_number", "left_semi")
    b = heads.where(F.col("kind") == "block").select(
        "block_date", "block_number", "block_time", "number_tx")
    r = heads.where(F.col("kind") == "receipt").select("block_number", "number_logs")
    fresh = b.join(r, "block_number").select(*BLOCK_COLUMNS)
    if not wh.exists(output):
        wh.append(output, fresh)
        return
    current = wh.read(output)
    old_dates = {x[0] for x in current.join(keys, "block_number", "left_semi").select("block_date").distinct().collect()}
    new_dates = {x[0] for x in fresh.select("block_date").distinct().collect()}
    affected = sorted(old_dates | new_dates)
    if not affected:
        return
    kept = current.where(F.col("block_date").isin(affected)).join(keys, "block_number", "left_anti")
    wh.replace_rows(output, kept.unionByName(fresh.select(*current.columns)), affected)


def stream_blocks(
    wh: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    output: str = "blocks",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming extraction of blocks into ``wh``'s ``output`` table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        staged = batch.checkpoint(eager=True)
        upsert_heads(wh, staged)
        rebuild_blocks(wh, output, staged)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


HOURLY = "hourly_blocks"
HOURLY_STATE = "_hourly_state"
HOURLY_BOUNDS = "_hourly_bounds"


def _day_of(ts_col: str = "block_time"):
    from ledgerloom.functions.timebuckets import utc_day

    return utc_day(ts_col)


def stream_hourly(
    wh: Warehouse,
    blocks: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the hourly rollup into ``hourly_blocks``: one row per closed UTC hour.

    An hour ``[h, h+1h)`` is closed once some block lies before ``h`` and some at or
    after ``h+1h``. Each micro-batch upserts its distinct blocks into a day-partitioned
    state table, widens the running time bounds, and rewrites the hour rows of the days
    it touched or newly closed. Blocks may arrive in any order: a late block updates its
    hour in place, so the table always equals the batch rollup of what has arrived, and
    replaying a batch or restarting never produces an hour twice.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        from ledgerloom.functions.timebuckets import utc_day, utc_hour

        new = batch.select("block_number", "block_time", "number_tx", "number_logs").dropDuplicates(
            ["block_number"]).withColumn("day", _day_of()).checkpoint(eager=True)
        seen = new.agg(F.min("block_time").alias("lo"), F.max("block_time").alias("hi")).first()
        old = wh.read(HOURLY_BOUNDS).first() if wh.exists(HOURLY_BOUNDS) else None
        lo = min(seen["lo"], old["lo"]) if old else seen["lo"]
        hi = max(seen["hi"], old["hi"]) if old else seen["hi"]

        touched = {r[0] for r in new.select("day").distinct().collect()}
        if old:  # hours that the wider bounds may have closed, by UTC day
            hour = F.expr("INTERVAL 1 HOUR")
            edges = wh.spark.createDataFrame(
                [(lo, old["lo"], old["hi"], hi)], "lo timestamp, old_lo timestamp, old_hi timestamp, hi timestamp"
            ).select(F.explode(F.array_union(
                F.sequence(utc_day("lo"), utc_day(F.col("old_lo") + hour)), F.sequence(utc_day(F.col("old_hi") - hour), utc_day("hi")),
            )))
            touched |= {r[0] for r in edges.collect()}

        if wh.exists(HOURLY_STATE):
            days = sorted({r[0] for r in new.select("day").distinct().collect()})
            current = wh.read(HOURLY_STATE).where(F.col("day").isin(days))
            merged = current.unionByName(new).dropDuplicates(["block_number"])
            wh.overwrite_partitions(HOURLY_STATE, merged)
        else:
            wh.append(HOURLY_STATE, new, partition_by=("day",))

        state = wh.read(HOURLY_STATE).where(F.col("day").isin(sorted(touched)))
        hours = state.groupBy(utc_hour("block_time").alias("hour"), "day").agg(
            F.count("*").alias("blocks"),
            F.sum("number_tx").cast("long").alias("transactions"),
            F.sum("number_logs").cast("long").alias("logs"),
        )
        closed = hours.where(
            (F.col("hour") > F.lit(lo)) & (F.col("hour") <= F.lit(hi) - F.expr("INTERVAL 1 HOUR"))
        ).select("hour", "blocks", "transactions", "logs", "day")
        if wh.exists(HOURLY):
            wh.overwrite_partitions(HOURLY, closed)
        elif not closed.isEmpty():
            wh.append(HOURLY, closed, partition_by=("day",))
        # last, so that a batch that is run again after a crash still sees what it has to close
        wh.overwrite(HOURLY_BOUNDS, wh.spark.createDataFrame([(lo, hi)], "lo timestamp, hi timestamp"))

    writer = blocks.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
