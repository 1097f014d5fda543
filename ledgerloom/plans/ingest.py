"""Jobs on what nodes replied: checks of endpoints and contract calls in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.abi_function import register_answered_function
from ledgerloom.operators.extract import REQUIRED_BLOCK_KEYS, REQUIRED_RECEIPT_KEYS, REQUIRED_TX_KEYS
from ledgerloom.sources.tables import ChainTables

# The calls that ingestion makes, in the order in which it needs them.
METHODS = ("eth_blockNumber", "eth_getBlockByNumber", "eth_getBlockReceipts")


def _has_keys(value: Column, keys: list[str]) -> Column:
    """Whether a variant is an object with all the keys; a key may hold a JSON null."""
    found = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.coalesce(F.size(F.array_except(F.array(*map(F.lit, keys)), found)) == 0, F.lit(False))


def _all_have_keys(value: Column, keys: list[str]) -> Column:
    """Whether a variant is an array of objects with all the keys."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(F.forall(items, lambda x: _has_keys(x, keys)), F.lit(False))


def check_rpc_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Which endpoints fully support the calls of ingestion, by their recorded exchanges.

    An endpoint passes if each of the three methods has an answer with all the keys that
    extraction reads. ``failed_method`` is the first one without.
    """
    exchanges = ChainTables(spark, folder).rpc_exchanges.dropDuplicates(["exchange_id"])
    reply = F.try_parse_json("reply")
    answers = F.coalesce(F.try_variant_get(reply, "$", "array<variant>"), F.array(reply))

    def good(answer: Column) -> Column:
        result = F.try_variant_get(answer, "$.result", "variant")
        text = (F.schema_of_variant(result) == "STRING") & (F.try_variant_get(result, "$", "string") != "")
        txs = F.try_variant_get(result, "$.transactions", "variant")
        block = _has_keys(result, REQUIRED_BLOCK_KEYS) & _all_have_keys(txs, REQUIRED_TX_KEYS)
        tests = (text, block, _all_have_keys(result, REQUIRED_RECEIPT_KEYS))
        return F.coalesce(*(F.when(F.col("method") == m, t) for m, t in zip(METHODS, tests, strict=True)), F.lit(False))

    counted = exchanges.select("endpoint", "method", "reply", F.size(F.filter(answers, good)).alias("good"))
    per_endpoint = counted.groupBy("endpoint").agg(
        F.count("*").alias("exchanges"), F.count_if(F.col("reply").isNull()).alias("timeouts"),
        F.sum("good").alias("good_answers"),
        *(F.coalesce(F.sum(F.when(F.col("method") == m, F.col("good"))), F.lit(0)).alias(m) for m in METHODS),
    )
    failed = F.coalesce(*(F.when(F.col(m) == 0, F.lit(m)) for m in METHODS))
    return per_endpoint.select(
        "endpoint", "exchanges", "timeouts", "good_answers", failed.alias("failed_method"), failed.isNull().alias("passed")
    )


def abi_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """ERC-20 metadata of every called contract through the SQL function ``erc20``."""
    replies = ChainTables(spark, folder).call_replies
    erc20 = register_answered_function(spark, "erc20", replies)
    contracts = replies.select(F.lower("contract_address").alias("contract_address")).distinct()
    return contracts.selectExpr(
        "contract_address",
        f"{erc20}(contract_address || ' name') AS name",
        f"{erc20}(contract_address || ' symbol') AS symbol",
        f"{erc20}(contract_address || ' decimals') AS decimals",
        f"{erc20}(contract_address || ' totalSupply') AS total_supply",
    )
