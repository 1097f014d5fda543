"""Account statements of the labelled fund wallets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import bigsum
from ledgerloom.operators import decode as dec
from ledgerloom.operators import tokens as tok
from ledgerloom.plans.events import committed_logs
from ledgerloom.plans.rollups import label_dimension
from ledgerloom.sources.tables import ChainTables

STRETCH_BLOCKS = 5_000
_LIMBS = [f"s{i}" for i in range(bigsum.LIMBS)]


def _wei(coins: Column) -> Column:
    """Whole coins with 18 decimals as an exact number of wei."""
    whole = F.floor(coins).cast("decimal(20,0)")
    rest = ((coins % F.lit(1).cast("decimal(1,0)")).cast("decimal(18,18)") * F.lit(10**18).cast("decimal(19,0)")).cast("decimal(18,0)")
    return (whole * F.lit(10**18).cast("decimal(19,0)") + rest).cast("decimal(38,0)")


def _leg(address: Column, amount: Column, minus: bool) -> Column:
    return F.struct(F.lower(address).alias("wallet"), F.coalesce(amount.cast("string"), F.lit("0")).alias("amount"), F.lit(minus).alias("minus"))


def running_balances(changes: DataFrame, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """Changes (sums of limbs ``s0``...) with exact ``change`` and ``balance`` texts.

    A busy wallet is cut into stretches of blocks. Their totals are carried forward first, so
    each stretch runs on its own and no task has to order all rows of a wallet.
    """
    account = ["wallet", "asset"]
    rows = changes.withColumn("stretch", F.floor(F.col("block_number") / stretch_blocks)).repartition(*account, "stretch")
    totals = rows.groupBy(*account, "stretch").agg(*(F.sum(s).alias(s) for s in _LIMBS))
    before = Window.partitionBy(*account).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*account, "stretch", *(F.coalesce(F.sum(s).over(before), F.lit(0)).cast("decimal(38,0)").alias(f"c{s}") for s in _LIMBS))
    so_far = Window.partitionBy(*account, "stretch").orderBy("block_number", "place", "tx_hash").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(carried, [*account, "stretch"]).withColumns(
        {f"b{s}": (F.sum(s).over(so_far) + F.col(f"c{s}")).cast("decimal(38,0)") for s in _LIMBS}
    )
    return summed.select(
        *account, "tx_hash", "block_number", "block_time",
        bigsum.render_signed([F.col(s) for s in _LIMBS]).alias("change"), bigsum.render_signed([F.col(f"b{s}") for s in _LIMBS]).alias("balance"),
    )


def fund_wallet_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Each change in coins and tokens of every labelled wallet, with the running balance.

    A transaction has one line for each asset. Coins count in wei: the value, if the transaction
    succeeded, and the fee, which the sender pays in any case. Balances start at 0.
    """
    t = ChainTables(spark, folder)
    wallets = label_dimension(t.address_labels).select(F.col("address").alias("wallet")).distinct()
    transfers = dec.decode_event(committed_logs(spark, folder, dec.ERC20_TRANSFER), dec.ERC20_TRANSFER, "tx_index")
    txs = tok.committed_transactions(t.chain_txs, t.load_commits)
    paid = F.when(F.col("success"), _wei(F.col("value")))
    fee = (F.col("gas_used") * F.col("gas_price")).cast("decimal(38,0)")
    places = ["tx_hash", "block_number", "block_time"]
    legs = transfers.select(
        F.col("contract_address").alias("asset"), *places, F.col("tx_index").cast("long").alias("place"),
        F.explode(F.array(_leg(F.col("to"), F.col("value"), False), _leg(F.col("from"), F.col("value"), True))).alias("leg"),
    ).unionByName(txs.withColumnRenamed("hash", "tx_hash").select(
        F.lit("coin").alias("asset"), *places, F.col("index").cast("long").alias("place"),
        F.explode(F.array(_leg(F.col("to"), paid, False), _leg(F.col("from"), paid, True), _leg(F.col("from"), fee, True))).alias("leg"),
    )).select("asset", *places, "place", "leg.*").join(wallets, "wallet")
    amounts = bigsum.limbs(F.col("amount"), negate=F.col("minus"))
    changes = legs.groupBy("wallet", "asset", "tx_hash").agg(
        F.min("block_number").alias("block_number"), F.min("block_time").alias("block_time"), F.min("place").alias("place"),
        *(F.sum(a).cast("decimal(38,0)").alias(s) for a, s in zip(amounts, _LIMBS, strict=True)),
    )
    return running_balances(changes)
