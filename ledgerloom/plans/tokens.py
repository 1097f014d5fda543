"""Token transfer models and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import hexcodec as hx
from ledgerloom.operators import decode as dec
from ledgerloom.operators import tokens as tok
from ledgerloom.operators.coverage import filter_committed
from ledgerloom.plans.events import decode_erc20_transfers
from ledgerloom.sources.tables import ChainTables


def token_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded ERC-20 transfers with symbol, scaled value and transaction context."""
    return token_transfers_with_raw(spark, folder).drop("raw_value")


def token_transfers_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Token transfers plus the decoded raw amount text as ``raw_value``."""
    t = ChainTables(spark, folder)
    transfers = decode_erc20_transfers(spark, folder)
    txs = tok.committed_transactions(t.chain_txs, t.load_commits)
    registry = tok.registry_current(t.token_registry)
    return tok.token_transfers(transfers, txs, registry, keep_raw=True)


def token_holder_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Exact net balance change of every holder of every token."""
    return tok.holder_balances(decode_erc20_transfers(spark, folder))


def top_holders_per_token(spark: SparkSession, folder: str) -> DataFrame:
    """The five holders with the largest net balance change of each token."""
    return tok.top_holders(token_holder_balances(spark, folder), 5)


def whale_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Token transfers of at least one million whole token units."""
    return token_transfers(spark, folder).where(F.col("value") >= 1_000_000).select(
        "tx_hash", "evt_index", "contract_address", "symbol", "from", "to", "value"
    )


def self_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Self-transfers, and transfers routed through a contract other than the tx target."""
    alone = F.lower("from") == F.lower("to")
    routed = F.col("tx_to").isNotNull() & (F.lower("tx_to") != F.lower("contract_address"))
    kinds = F.array_compact(F.array(F.when(alone, "self"), F.when(routed, "routed")))
    return token_transfers(spark, folder).select(
        F.explode(kinds).alias("kind"), "tx_hash", "evt_index", "contract_address", "from", "to", "tx_to"
    )


def filter_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers by symbol list, or by decimals range and value, within a block window.

    The window starts 1,000 blocks after the first transfer. Its bounds are one row, from the
    narrow columns that tell which transfers have their transaction.
    """
    tt = token_transfers(spark, folder)
    ends = tt.agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"))
    cond = (
        F.col("symbol").isin("ARD", "SOLX")
        | (F.col("decimals").between(6, 8) & (F.col("value") > 100))
    ) & F.col("block_number").between(F.col("lo") + 1000, F.col("hi"))
    return tt.crossJoin(ends).where(cond).select(
        "tx_hash", "evt_index", "block_number", "symbol", "decimals", "value"
    )


def filter_null_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers with no decimals, or with a NaN or infinite scaled value."""
    tt = token_transfers(spark, folder)
    reason = F.when(F.col("decimals").isNull(), F.lit("no_decimals")).when(
        F.isnan("value") | (F.abs(F.col("value")) == float("inf")), F.lit("not_finite")
    )
    return tt.select("tx_hash", "evt_index", "contract_address", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def preview_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 20 token transfers in a total order (block, then log index, descending)."""
    tt = token_transfers(spark, folder)
    top = tt.orderBy(F.col("block_number").desc(), F.col("evt_index").desc()).limit(20)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("block_number").desc(), F.col("evt_index").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "block_number", "evt_index", "tx_hash", "contract_address", "symbol", "value",
    )


def tokens_missing_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts moving in transfers with no registry row that has a name."""
    t = ChainTables(spark, folder)
    transfers = decode_erc20_transfers(spark, folder)
    named = t.token_registry.where(F.col("name").isNotNull()).select(
        F.lower("contract_address").alias("contract_address")
    )
    counts = transfers.groupBy("contract_address").agg(
        F.count("*").alias("transfers"), F.max("block_number").alias("last_block")
    )
    return counts.join(named, "contract_address", "left_anti")


ZERO_ADDRESS = "0x" + "0" * 40


def token_mint_burn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens minted (sent from the zero address) and burned (sent to it) per token and
    UTC day, exact, with the net supply change; days without either are left out.

    Reads committed chain logs and the further supply logs, which another job loads.

    Amounts are summed as base-10^18 limbs with partial aggregation, so a hot token is
    pre-aggregated before the shuffle and no amount is rounded.
    """
    from ledgerloom.functions import bigsum
    from ledgerloom.functions.timebuckets import utc_day

    supply = dec.latest_logs(ChainTables(spark, folder).supply_logs, [dec.ERC20_TRANSFER])
    transfers = decode_erc20_transfers(spark, folder).unionByName(dec.decode_event(supply, dec.ERC20_TRANSFER))
    mint = F.col("from") == ZERO_ADDRESS
    burn = F.col("to") == ZERO_ADDRESS
    minted = bigsum.limbs(F.when(mint, F.col("value")).otherwise(F.lit("0")))
    burned = bigsum.limbs(F.when(burn, F.col("value")).otherwise(F.lit("0")))
    sums = transfers.where(mint | burn).groupBy("contract_address", utc_day("block_time").alias("day")).agg(
        F.count_if(mint).alias("mints"),
        F.count_if(burn).alias("burns"),
        *[F.sum(c).alias(f"m{i}") for i, c in enumerate(minted)],
        *[F.sum(c).alias(f"b{i}") for i, c in enumerate(burned)],
    )
    m = [F.col(f"m{i}") for i in range(bigsum.LIMBS)]
    b = [F.col(f"b{i}") for i in range(bigsum.LIMBS)]
    return sums.select(
        "contract_address", "day", "mints", "burns",
        bigsum.render_signed(m).alias("minted"),
        bigsum.render_signed(b).alias("burned"),
        bigsum.render_signed([x - y for x, y in zip(m, b)]).alias("net_supply_change"),
    )


def fund_wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Exact net balance change of every labelled fund wallet in every token it touched.

    Holder balances meet the clean label dimension on address.
    """
    from ledgerloom.plans.rollups import label_dimension

    labels = label_dimension(ChainTables(spark, folder).address_labels).select("etf_ticker", "address")
    balances = token_holder_balances(spark, folder)
    joined = balances.join(labels, balances["holder"] == labels["address"])
    return joined.select("etf_ticker", "holder", "contract_address", "balance", "transfers")


def nft_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Current owner of every NFT (NULL once burned), and since when.

    Transfers carry the signature of token transfers, with the token id as a fourth topic.
    """
    t = ChainTables(spark, folder)
    logs = filter_committed(t.chain_logs, t.load_commits, "chain_logs").unionByName(t.supply_logs)
    moved = dec.latest_logs(logs, [dec.ERC20_TRANSFER]).where(
        (F.lower("topic1") == dec.ERC20_TRANSFER.topic0) & F.col("topic2").isNotNull() & F.col("topic3").isNotNull() & F.col("topic4").isNotNull()
    )
    last = F.struct("block_number", "index", "tx_hash", hx.topic_address("topic3").alias("owner"), "block_time")
    held = moved.groupBy(F.lower("contract_address").alias("contract_address"), F.lower("topic4").alias("topic4")).agg(
        F.max(last).alias("last"), F.count("*").alias("transfers")
    )
    owner = F.col("last.owner")
    return held.select(
        "contract_address", hx.uint_text(hx.strip_hex("topic4")).alias("token_id"), F.when(owner != "0x" + "0" * 40, owner).alias("owner"),
        F.col("last.block_number").alias("since_block"), F.col("last.block_time").alias("since_time"), "transfers",
    )
