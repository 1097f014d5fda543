"""Token models: the registry view, token transfers, holder balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import bigsum
from ledgerloom.operators.common import latest_per_key
from ledgerloom.operators.coverage import filter_committed

TOKEN_TRANSFER_COLUMNS = [
    "block_date",
    "block_number",
    "block_time",
    "updated_time",
    "contract_address",
    "symbol",
    "decimals",
    "tx_hash",
    "evt_index",
    "from",
    "to",
    "value",
    "tx_from",
    "tx_to",
    "tx_method_id",
]


def registry_current(registry: DataFrame) -> DataFrame:
    """One registry row per contract (lower case).

    The latest row with a name wins; a contract that never got a name keeps its latest
    row. Stored rows repeat contracts (failed calls are retried and appended), so this
    view is what joins read, never the raw table.
    """
    keyed = registry.withColumn("contract_address", F.lower("contract_address"))
    return latest_per_key(
        keyed,
        ["contract_address"],
        [F.col("name").isNull().asc(), F.col("updated_time").desc()],
    ).select("contract_address", "updated_time", "name", "symbol", "decimals")


def committed_transactions(txs: DataFrame, commits: DataFrame, table: str = "chain_txs") -> DataFrame:
    """Committed transactions, one per hash with the latest ``updated_time``."""
    committed = filter_committed(txs, commits, table)
    keyed = committed.withColumn("hash", F.lower("hash"))
    return latest_per_key(keyed, ["hash"], [F.col("updated_time").desc()])


def scale_amount(raw_text, decimals):
    """Raw integer text as double, times 10^-decimals; NULL when decimals is NULL."""
    return raw_text.cast("double") * F.pow(F.lit(10.0), -decimals)


def token_transfers(
    transfers: DataFrame, transactions: DataFrame, registry: DataFrame, keep_raw: bool = False
) -> DataFrame:
    """Decoded transfers with token metadata and their transaction's context.

    ``transfers`` is a decoded ``erc20_evt_transfer`` table, ``transactions`` one row per
    (lower-case) hash, ``registry`` one row per contract (see :func:`registry_current`).
    Both event and transaction sides arrive hash-partitioned by transaction hash from
    their latest-version windows, so their join needs no further shuffle. Events without
    their transaction are dropped (inner join on block and hash); unknown tokens keep
    NULL metadata (left join). Spark broadcasts the registry where its measured bytes allow
    it; otherwise adaptive execution splits the partitions of hot contracts.
    """
    tx = transactions.select(
        F.col("block_number").alias("_tx_block"),
        F.col("hash").alias("_tx_hash"),
        F.col("from").alias("tx_from"),
        F.col("to").alias("tx_to"),
        F.col("method_id").alias("tx_method_id"),
    )
    tk = registry.select(F.col("contract_address").alias("_tk_contract"), "symbol", "decimals")
    joined = transfers.join(
        tx,
        (transfers["block_number"] == tx["_tx_block"]) & (transfers["tx_hash"] == tx["_tx_hash"]),
        "inner",
    ).join(tk, F.col("contract_address") == F.col("_tk_contract"), "left")
    return joined.select(
        "block_date",
        "block_number",
        "block_time",
        "updated_time",
        "contract_address",
        "symbol",
        "decimals",
        "tx_hash",
        "evt_index",
        "from",
        "to",
        scale_amount(F.col("value"), F.col("decimals")).alias("value"),
        "tx_from",
        "tx_to",
        "tx_method_id",
        *([F.col("value").alias("raw_value")] if keep_raw else []),
    )


def holder_balances(transfers: DataFrame) -> DataFrame:
    """Net raw balance change per ``(contract_address, holder)``, exact.

    Each transfer becomes two legs in one pass (credit to ``to``, debit from ``from``),
    and the legs are summed per limb with partial aggregation, so a hot token is
    pre-aggregated on the map side before the shuffle. A self-transfer nets to zero and
    counts once: its debit leg is not counted.
    """
    legs = transfers.select(
        "contract_address",
        "value",
        (F.col("from") == F.col("to")).alias("_self"),
        F.explode(F.array(
            F.struct(F.col("to").alias("holder"), F.lit(False).alias("debit")),
            F.struct(F.col("from").alias("holder"), F.lit(True).alias("debit")),
        )).alias("leg"),
    )
    limb_cols = bigsum.limbs(F.col("value"), negate=F.col("leg.debit"))
    sums = legs.groupBy("contract_address", F.col("leg.holder").alias("holder")).agg(
        *[F.sum(c).alias(f"s{i}") for i, c in enumerate(limb_cols)],
        F.count_if(~(F.col("_self") & F.col("leg.debit"))).alias("transfers"),
    )
    return sums.select(
        "contract_address",
        "holder",
        bigsum.render_signed([F.col(f"s{i}") for i in range(bigsum.LIMBS)]).alias("balance"),
        F.col("transfers").cast("long"),
    )


def top_holders(balances: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` holders with the greatest exact balance per contract, ties by holder.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so a contract with millions of holders ships only ``k`` rows per input partition.
    """
    key = bigsum.sort_key(F.col("balance"))
    w = Window.partitionBy("contract_address").orderBy(
        key["sign"].desc(), key["len"].desc(), key["digits"].desc(), F.col("holder").asc()
    )
    return (
        balances.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("contract_address", F.col("rank").cast("int"), "holder", "balance")
    )
