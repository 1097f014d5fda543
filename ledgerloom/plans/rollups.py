"""Time-grain rollups published only for buckets that every upstream fully covers.

A bucket ``[t, t+g)`` is complete for a block-grain upstream when the upstream's
committed range starts before ``t`` (its first block's time is earlier than ``t``) and
ends at or after ``t+g``. Partial first and last buckets
are withheld, so a rollup never publishes a number that a later load would change.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import bigsum
from ledgerloom.functions.timebuckets import GRAIN_SECONDS, utc_bucket, utc_day
from ledgerloom.operators import coverage as cov
from ledgerloom.operators import decode as dec
from ledgerloom.operators import tokens as tok
from ledgerloom.operators.common import trimmed
from ledgerloom.plans.events import clean_labels, committed_logs, decode_erc20_transfers, decode_pool_swaps
from ledgerloom.plans.tokens import token_transfers
from ledgerloom.sources.tables import ChainTables


def block_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Time span of each table's committed block range."""
    t = ChainTables(spark, folder).whole
    known = cov.known_block_times(t.chain_blocks, t.block_payloads)
    return cov.block_time_bounds(t.load_commits, known)


@dataclass(frozen=True)
class TimeSpan:
    from_block: int | None
    from_time: datetime | None
    to_time: datetime | None


def upstream_spans(spark: SparkSession, folder: str, tables: list[str], seconds: bool = False) -> list[TimeSpan]:
    """Time spans of the given upstream tables (one small row each, on the driver).

    ``seconds`` gives times as epoch seconds with fractions instead of timestamps.
    """
    rows = block_time_bounds(spark, folder)
    if seconds:
        rows = rows.withColumns({c: F.unix_micros(c) / 1e6 for c in ("from_time", "to_time")})
    bounds = {r["table_name"]: r for r in rows.collect()}
    spans = []
    for name in tables:
        r = bounds.get(name)
        spans.append(TimeSpan(r["from_block"], r["from_time"], r["to_time"]) if r else TimeSpan(None, None, None))
    return spans


def complete_bucket_filter(bucket: Column, grain: str, spans: list[TimeSpan], from_genesis: bool = False) -> Column:
    """Condition on a bucket-start column: true for buckets every span fully covers.

    With ``from_genesis``, coverage from block 0 on also counts for its first bucket.
    """
    width = timedelta(seconds=GRAIN_SECONDS[grain])
    cond = F.lit(True)
    for s in spans:
        if s.from_time is None or s.to_time is None:
            return F.lit(False)
        end_ok = bucket <= F.lit(s.to_time - width)
        start_ok = F.lit(True) if from_genesis and s.from_block == 0 else bucket > F.lit(s.from_time)
        cond = cond & start_ok & end_ok
    return cond


def _day_start(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def chain_summary(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    """Blocks, transactions, logs and gas used per complete UTC hour or day.

    Blocks count once per number and transactions once per hash, only inside their
    table's committed ranges. The two sides aggregate separately to one row per bucket
    before they meet, so the join is between two small tables.
    """
    t = ChainTables(spark, folder)
    spans = upstream_spans(spark, folder, ["chain_blocks", "chain_txs"])
    blocks = cov.filter_committed(t.chain_blocks, t.load_commits, "chain_blocks")
    blocks = blocks.dropDuplicates(["block_number"])
    txs = tok.committed_transactions(t.chain_txs, t.load_commits)
    bucket = utc_bucket("block_time", grain).alias("bucket")
    per_block = blocks.groupBy(bucket).agg(F.count("*").alias("blocks"), F.sum("number_logs").cast("long").alias("logs"))
    per_tx = txs.groupBy(bucket).agg(F.count("*").alias("transactions"), F.sum("gas_used").cast("decimal(38,0)").alias("gas_used"))
    joined = per_block.join(per_tx, "bucket", "full")
    return joined.where(complete_bucket_filter(F.col("bucket"), grain, spans)).select(
        "bucket",
        F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("logs", F.lit(0)).cast("long").alias("logs"),
        F.coalesce("gas_used", F.lit(0)).cast("decimal(38,0)").alias("gas_used"),
    )


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks, transactions, logs and gas used per complete UTC day."""
    return chain_summary(spark, folder, "day").select(utc_day("bucket").alias("day"), "blocks", "transactions", "logs", "gas_used")


def daily_active_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct token contracts with a transfer on each complete UTC day."""
    spans = upstream_spans(spark, folder, ["chain_logs"])
    transfers = decode_erc20_transfers(spark, folder)
    per_day = transfers.groupBy(utc_day("block_time").alias("day")).agg(
        F.count_distinct("contract_address").alias("active_contracts")
    )
    return per_day.where(complete_bucket_filter(_day_start(F.col("day")), "day", spans))


def daily_token_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer count and scaled volume per token and complete UTC day."""
    spans = upstream_spans(spark, folder, ["chain_logs", "chain_txs"])
    tt = token_transfers(spark, folder).where(F.col("value").isNotNull())
    per_day = tt.groupBy("contract_address", utc_day("block_time").alias("day")).agg(
        F.max("symbol").alias("symbol"),
        F.count("*").alias("transfers"),
        F.sum("value").alias("volume"),
    )
    return per_day.where(complete_bucket_filter(_day_start(F.col("day")), "day", spans)).select(
        "contract_address", "day", "symbol", "transfers", "volume"
    )


def daily_dex_token_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Volume of each token traded through swap pools on each complete UTC day.

    A trade leg is a transfer to or from a pool that swapped in the same transaction. It
    counts once, also if it goes from one such pool to another. ``raw_volume`` is exact.
    """
    t = ChainTables(spark, folder)
    spans = upstream_spans(spark, folder, ["chain_logs"])
    logs = committed_logs(spark, folder, dec.ERC20_TRANSFER, dec.POOL_SWAP)
    swapped = dec.decode_event(logs, dec.POOL_SWAP).groupBy("tx_hash").agg(
        F.collect_set("contract_address").alias("pools")  # of one transaction, so few
    )
    legs = dec.decode_event(logs, dec.ERC20_TRANSFER).join(swapped, "tx_hash").select(
        F.col("contract_address").alias("token"), utc_day("block_time").alias("day"), "value",
        F.posexplode(F.array_intersect(F.array("from", "to"), "pools")).alias("nth", "pool"),
    )
    first = F.col("nth") == 0
    per_day = legs.groupBy("token", "day").agg(
        F.count_if(first).alias("legs"), F.count_distinct("pool").alias("pools"),
        *[F.sum(F.when(first, c)).alias(f"s{i}") for i, c in enumerate(bigsum.limbs(F.col("value")))],
    ).where(complete_bucket_filter(_day_start(F.col("day")), "day", spans)).withColumn(
        "raw_volume", bigsum.render_signed([F.col(f"s{i}") for i in range(bigsum.LIMBS)])
    )
    registry = tok.registry_current(t.token_registry).select(F.col("contract_address").alias("token"), "symbol", "decimals")
    return per_day.join(registry, "token", "left").select(
        "token", "day", "symbol", "legs", "pools", "raw_volume",
        (F.col("raw_volume").cast("double") / F.pow(F.lit(10.0), "decimals")).alias("volume"),
    )


def hourly_transfer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """ERC-20 transfers and distinct contracts per complete UTC hour of log coverage."""
    spans = upstream_spans(spark, folder, ["chain_logs"])
    transfers = decode_erc20_transfers(spark, folder)
    per_hour = transfers.groupBy(utc_bucket("block_time", "hour").alias("hour")).agg(
        F.count("*").alias("transfers"), F.count_distinct("contract_address").alias("contracts")
    )
    return per_hour.where(complete_bucket_filter(F.col("hour"), "hour", spans, from_genesis=True))


def hourly_pool_prices(spark: SparkSession, folder: str) -> DataFrame:
    """First, highest, lowest and last price of each swap pool in each complete UTC hour.

    Prices are whole numbers of up to 78 digits; padded with zeros they compare as text.
    """
    spans = upstream_spans(spark, folder, ["chain_logs"])
    swaps = decode_pool_swaps(spark, folder).withColumn("price", F.lpad("price", 78, "0"))
    place = F.struct("block_number", "evt_index", "tx_hash")
    per_hour = swaps.groupBy(F.col("contract_address").alias("pool"), utc_bucket("block_time", "hour").alias("hour")).agg(
        F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", place).alias("close"), F.count("*").alias("swaps"),
    ).where(complete_bucket_filter(F.col("hour"), "hour", spans, from_genesis=True))
    return per_hour.withColumns({c: F.regexp_replace(c, "^0+(?=.)", "") for c in ("open", "high", "low", "close")})


def label_dimension(labels: DataFrame) -> DataFrame:
    """Clean wallet labels: one row per ``(address, etf_ticker)``.

    Addresses are trimmed and lower-cased, issuer and ticker trimmed; rows without a
    ticker or with a malformed address are dropped; flags of repeated pairs are OR-ed
    and the smallest issuer kept.
    """
    cleaned = labels.select(
        trimmed("issuer").alias("issuer"),
        F.lower(trimmed("address")).alias("address"),
        trimmed("etf_ticker").alias("etf_ticker"),
        "track_inflow", "track_outflow", "inverse_values",
    ).where(F.col("etf_ticker").isNotNull() & F.col("address").rlike(r"^0x[0-9a-f]{40}\z"))
    return cleaned.groupBy("address", "etf_ticker").agg(
        F.min("issuer").alias("issuer"),
        F.bool_or("track_inflow").alias("track_inflow"),
        F.bool_or("track_outflow").alias("track_outflow"),
        F.bool_or("inverse_values").alias("inverse_values"),
    ).select("issuer", "address", "etf_ticker", "track_inflow", "track_outflow", "inverse_values")


def load_address_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded wallet labels as a typed, clean dimension."""
    return label_dimension(ChainTables(spark, folder).address_labels)


def labelled_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily inflow, outflow and net token flow of each labelled fund.

    Each transfer is read once and split into two legs (its recipient as an inflow, its
    sender as an outflow); the legs meet the label table in one join on address and direction, and are summed per ticker, token and day. A transfer
    between two wallets of one ticker lands on both sides.
    """
    labels = clean_labels(ChainTables(spark, folder).address_labels).select(
        "etf_ticker", "address", "track_inflow", "track_outflow", "inverse_values"
    ).distinct()
    inverse = labels.groupBy("etf_ticker").agg(F.bool_or("inverse_values").alias("_inv"))
    sides = labels.select(
        "etf_ticker", F.col("address").alias("_a"),
        F.explode(F.array(
            F.when(F.col("track_inflow"), F.lit("in")), F.when(F.col("track_outflow"), F.lit("out"))
        )).alias("_side"),
    ).where(F.col("_side").isNotNull()).distinct()
    tt = token_transfers(spark, folder).where(F.col("value").isNotNull())
    legs = tt.select(
        "contract_address", "block_date", "value",
        F.explode(F.array(
            F.struct(F.col("to").alias("address"), F.lit("in").alias("side")),
            F.struct(F.col("from").alias("address"), F.lit("out").alias("side")),
        )).alias("leg"),
    )
    matched = legs.join(
        sides, (F.col("leg.address") == F.col("_a")) & (F.col("leg.side") == F.col("_side"))
    )
    sums = matched.groupBy("etf_ticker", "contract_address", "block_date").agg(
        F.sum(F.when(F.col("_side") == "in", F.col("value")).otherwise(F.lit(0.0))).alias("inflow"),
        F.sum(F.when(F.col("_side") == "out", F.col("value")).otherwise(F.lit(0.0))).alias("outflow"),
    )
    sign = F.when(F.col("_inv"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return sums.join(inverse, "etf_ticker").select(
        "etf_ticker", "contract_address", "block_date",
        (F.col("inflow") * sign).alias("inflow"),
        (F.col("outflow") * sign).alias("outflow"),
        ((F.col("inflow") - F.col("outflow")) * sign).alias("net"),
    )
