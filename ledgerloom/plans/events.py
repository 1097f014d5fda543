"""Decoded event tables over committed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import decode as dec
from ledgerloom.operators.common import latest_per_key, trimmed
from ledgerloom.sources.tables import ChainTables


def committed_logs(spark: SparkSession, folder: str, *events: dec.EventSpec) -> DataFrame:
    """Committed logs of the folder, one row per ``(tx_hash, index)``, for the given events."""
    t = ChainTables(spark, folder)
    return dec.prepare_logs(t.chain_logs, t.load_commits, events=events)


def decode_erc20_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """ERC-20 ``Transfer`` events: sender, recipient and exact amount as base-10 text."""
    return dec.decode_event(committed_logs(spark, folder, dec.ERC20_TRANSFER), dec.ERC20_TRANSFER)


def decode_erc20_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """ERC-20 ``Approval`` events: owner, spender and allowance."""
    return dec.decode_event(committed_logs(spark, folder, dec.ERC20_APPROVAL), dec.ERC20_APPROVAL)


def decode_pool_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pool ``Swap`` events with signed 256-bit amounts."""
    return dec.decode_event(committed_logs(spark, folder, dec.POOL_SWAP), dec.POOL_SWAP)


def decode_note_events(spark: SparkSession, folder: str) -> DataFrame:
    """Board ``Note`` events with their dynamic UTF-8 text."""
    return dec.decode_event(committed_logs(spark, folder, dec.BOARD_NOTE), dec.BOARD_NOTE)


def decode_allotment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Grant ``Allotment`` events, whose parameters are lists and a tuple.

    Reads the logs of the supply contracts, which are loaded without committed ranges.
    """
    logs = dec.latest_logs(ChainTables(spark, folder).supply_logs, [dec.GRANT_ALLOTMENT])
    return dec.decode_event(logs, dec.GRANT_ALLOTMENT).drop("block_date", "updated_time")


def decode_digest_events(logs: DataFrame) -> DataFrame:
    """Board ``Digest`` events: the texts of an hour's notes, and their ids by author."""
    from ledgerloom.functions.timebuckets import utc_hour

    return dec.decode_event(dec.latest_logs(logs), dec.BOARD_DIGEST).select("board", utc_hour("block_time").alias("hour"), "texts", "ids")


def decode_multi_event(spark: SparkSession, folder: str) -> DataFrame:
    """All four known events decoded from one pass over the logs.

    The logs are tagged once (a single ``topic1`` filter over one scan); each event is
    decoded from the tagged rows. The returned rows list every decoded log with its
    event name and envelope; :func:`decode_all_events` gives the per-event tables.
    """
    tagged = dec.tag_events(committed_logs(spark, folder, *dec.KNOWN_EVENTS), dec.KNOWN_EVENTS)
    return tagged.select(
        "event_name",
        "block_number",
        "block_time",
        F.lower("contract_address").alias("contract_address"),
        F.lower("tx_hash").alias("tx_hash"),
        F.col("index").cast("int").alias("evt_index"),
    )


def decode_all_events(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """One decoded DataFrame per known event, all from one tagged scan of the logs."""
    tagged = dec.tag_events(committed_logs(spark, folder, *dec.KNOWN_EVENTS), dec.KNOWN_EVENTS)
    return {spec.table_name: dec.decode_tagged(tagged, spec) for spec in dec.KNOWN_EVENTS}


def union_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and approvals stacked by column name, tagged ``Transfer``/``Approval``."""
    logs = committed_logs(spark, folder, dec.ERC20_TRANSFER, dec.ERC20_APPROVAL)
    stacked = dec.union_decoded({
        "Transfer": dec.decode_event(logs, dec.ERC20_TRANSFER),
        "Approval": dec.decode_event(logs, dec.ERC20_APPROVAL),
    })
    return stacked.select(
        "event_name", "block_date", "block_number", "block_time", "contract_address",
        "tx_hash", "evt_index", "from", "to", "owner", "spender", "value",
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Uploaded wallet labels with trimmed lower-case addresses and a ticker."""
    return labels.where(F.col("etf_ticker").isNotNull()).withColumn(
        "address", F.lower(trimmed("address"))
    )


def decode_transfers_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transfers with the label ticker of sender and recipient.

    The smallest ticker of each address is joined to both sides. Spark broadcasts the
    labels where their measured size allows it, so no transfer is shuffled then.
    """
    t = ChainTables(spark, folder)
    transfers = decode_erc20_transfers(spark, folder)
    tickers = clean_labels(t.address_labels).groupBy("address").agg(F.min("etf_ticker").alias("ticker"))
    frm = tickers.select(F.col("address").alias("_fa"), F.col("ticker").alias("from_ticker"))
    to = tickers.select(F.col("address").alias("_ta"), F.col("ticker").alias("to_ticker"))
    out = transfers.join(frm, transfers["from"] == frm["_fa"], "left").join(
        to, transfers["to"] == to["_ta"], "left"
    )
    return out.select(
        "tx_hash", "evt_index", "block_number", "contract_address", "from", "to", "value",
        "from_ticker", "to_ticker",
    )


def latest_approvals(approvals: DataFrame) -> DataFrame:
    """The latest approval per ``(contract, owner, spender)`` by block, then log index."""
    return latest_per_key(
        approvals, ["contract_address", "owner", "spender"],
        [F.col("block_number").desc(), F.col("evt_index").desc()],
    )


UINT256_MAX = "115792089237316195423570985008687907853269984665640564039457584007913129639935"


def unlimited_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Owner, token and spender pairs whose latest approval is unlimited (2^256-1)."""
    latest = latest_approvals(decode_erc20_approvals(spark, folder))
    return latest.where(F.col("value") == UINT256_MAX).select(
        "contract_address", "owner", "spender", "block_number", "tx_hash"
    )


def swap_pool_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Swaps, distinct senders and distinct recipients per pool and UTC day."""
    from ledgerloom.functions.timebuckets import utc_day

    swaps = decode_pool_swaps(spark, folder)
    return swaps.groupBy("contract_address", utc_day("block_time").alias("day")).agg(
        F.count("*").alias("swaps"),
        F.count_distinct("sender").alias("senders"),
        F.count_distinct("recipient").alias("recipients"),
    )
