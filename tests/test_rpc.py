"""JSON-RPC transports, block and receipt fetches, contract calls and ABI SQL functions.

All node replies here are made up for the test and served in-process.
"""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

from ledgerloom.operators import abi_function as af
from ledgerloom.plans import ingest
from ledgerloom.sources import rpc

# Python tasks carry this module's fake node by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeNode:
    """An in-process node: blocks 1..N, receipts for blocks up to M, reverting calls."""

    def __init__(self, blocks: int, receipts: int, reverse: bool = True):
        self.blocks, self.receipts, self.reverse = blocks, receipts, reverse

    def __call__(self, batch):
        out = []
        for req in batch:
            method, params = req["method"], req["params"]
            if method == "eth_getBlockByNumber":
                n = int(params[0], 16)
                result = None if n > self.blocks else {
                    "number": hex(n), "hash": "0x" + format(n, "064x"), "timestamp": hex(1756684800 + 12 * n),
                    "transactions": [{"hash": "0x" + format(n * 10 + i, "064x")} for i in range(n % 3)],
                }
                out.append({"jsonrpc": "2.0", "id": req["id"], "result": result})
            elif method == "eth_getBlockReceipts":
                n = int(params[0], 16)
                result = None if n > self.receipts else [{"logs": [{}] * (n % 4)} for _ in range(n % 3)]
                out.append({"jsonrpc": "2.0", "id": req["id"], "result": result})
            elif method == "eth_call":
                data = params[0]["data"]
                if data.startswith(af.function_selector("decimals()")):
                    out.append({"jsonrpc": "2.0", "id": req["id"], "result": "0x" + format(6, "064x")})
                elif data.startswith(af.function_selector("name()")):
                    text = "Made Up Coin".encode().hex().ljust(64, "0")
                    res = "0x" + format(32, "064x") + format(12, "064x") + text
                    out.append({"jsonrpc": "2.0", "id": req["id"], "result": res})
                else:
                    out.append({"jsonrpc": "2.0", "id": req["id"], "error": {"code": 3, "message": "execution reverted"}})
        return list(reversed(out)) if self.reverse else out


def test_retries_fail_over_and_exhaust():
    calls = []

    def post(endpoint, batch):
        calls.append(endpoint)
        if endpoint == "dead":
            raise TimeoutError("no answer")
        if endpoint == "partial":
            return batch[:1] and [{"id": batch[0]["id"], "result": 1}]
        return [{"id": r["id"], "result": 2} for r in reversed(batch)]

    batch = [{"id": 0}, {"id": 1}]
    assert rpc.with_retries(post, ["dead", "partial", "good"], batch, 2, 0)[0]["result"] == 2
    assert calls == ["dead", "partial", "good"]
    with pytest.raises(rpc.RpcError):
        rpc.with_retries(post, ["dead", "partial"], batch, 2, 0)


def test_fetch_blocks_and_receipts(spark):
    node = FakeNode(blocks=40, receipts=30)
    blocks = rpc.fetch_blocks(spark, 1, 50, node, blocks_per_task=16, batch_size=7)
    rows = {r.block_number: r for r in blocks.collect()}
    assert sorted(rows) == list(range(1, 41))
    assert rows[5].number_tx == 2 and json.loads(rows[5].transactions)["number"] == "0x5"
    receipts = {r.block_number: r for r in rpc.fetch_receipts(blocks, node, batch_size=9).collect()}
    assert sorted(receipts) == list(range(1, 31))
    assert receipts[7].number_tx == 1 and receipts[7].number_logs == 3


def test_call_contracts_records_reverts(spark):
    node = FakeNode(0, 0)
    calls = spark.createDataFrame(
        [("0x" + "ab" * 20, af.function_selector("decimals()"), 9), ("0x" + "ab" * 20, "0xdeadbeef", 9)],
        "contract_address string, call_data string, block_number bigint")
    got = {r.call_data: (r.result, r.error) for r in rpc.call_contracts(calls, node).collect()}
    assert got[af.function_selector("decimals()")] == ("0x" + format(6, "064x"), None)
    assert got["0xdeadbeef"] == (None, "execution reverted")


def test_abi_sql_function(spark):
    af.register_abi_function(spark, "erc20", FakeNode(0, 0), name="erc20_fake")
    token = "0x" + "ab" * 20
    row = spark.sql(
        f"SELECT erc20_fake('{token} name') AS n, erc20_fake('{token} decimals') AS d, "
        f"erc20_fake('{token} symbol') AS s, erc20_fake('{token} balanceOf 0x{'11' * 20}') AS b, "
        f"erc20_fake('{token} nosuch') AS x"
    ).first()
    assert (row.n, row.d, row.s, row.b, row.x) == ("Made Up Coin", "6", None, None, None)


def test_abi_sql_function_over_stored_replies(spark):
    token, holder = "0x" + "ab" * 20, "0x" + "11" * 20
    text = "0x" + format(32, "064x") + format(4, "064x") + b"Coin".hex().ljust(64, "0")
    name, balance = af.function_selector("name()"), af.function_selector("balanceOf(address)") + "0" * 24 + "11" * 20
    at = dt.datetime(2025, 9, 1)
    replies = spark.createDataFrame([
        (token.upper().replace("0X", "0x"), name, 5, 1, at, text, None),
        (token, name, 6, 1, at, None, "execution reverted"),
        (token, balance, 5, 1, at, "0x" + format(7, "064x"), None),
        (token, balance, 6, 1, at, "0x" + format(8, "064x"), None),  # the latest block counts
    ], rpc.CALL_REPLY_SCHEMA)
    af.register_answered_function(spark, "erc20", replies, name="erc20_stored")
    asked = spark.createDataFrame([(token,)], "t string").selectExpr(
        "erc20_stored(t || ' name') AS n", f"erc20_stored(t || ' balanceOf {holder}') AS b", "erc20_stored(t || ' symbol') AS s")
    assert tuple(asked.first()) == ("Coin", "8", None)


def test_endpoint_check(spark, tmp_path):
    """Made-up exchanges: keys with null count as present, missing ones fail an answer."""
    tx = dict.fromkeys(["hash", "nonce", "transactionIndex", "from", "to", "value", "gasPrice", "gas", "input", "type"])
    block = {"number": "0x1", "hash": "0x2", "timestamp": "0x3", "transactions": [tx]}
    receipt = dict.fromkeys(["blockHash", "from", "gasUsed", "to", "status", "transactionHash", "transactionIndex", "logs"])
    short = {**block, "transactions": [{"hash": "0x4"}]}

    def many(*results):
        return json.dumps([{"id": i, "result": r} for i, r in enumerate(results)])

    head, blocks, receipts = "eth_blockNumber", "eth_getBlockByNumber", "eth_getBlockReceipts"
    rows = [
        (1, "a", head, many("0x5")[1:-1]), (2, "a", blocks, many(block, short, None)), (3, "a", receipts, many([receipt], [])),
        (3, "a", receipts, many([receipt], [])),  # a copy
        (4, "b", head, many("0x5")[1:-1]), (5, "b", blocks, many(short)), (6, "b", receipts, None),
        (7, "c", head, "{not json"), (8, "c", head, many("", 5)), (9, "c", "eth_call", many("0x1")),
    ]
    spark.createDataFrame(rows, "exchange_id long, endpoint string, method string, reply string").write.parquet(
        f"{tmp_path}/rpc_exchanges.parquet")
    got = {r[0]: tuple(r)[1:] for r in ingest.check_rpc_endpoints(spark, str(tmp_path)).collect()}
    assert got == {"a": (3, 0, 4, None, True), "b": (3, 1, 1, blocks, False), "c": (3, 0, 0, head, False)}


def test_abi_argument_encoding_and_reply_decoding():
    assert af.encode_arg("address", "0x" + "AB" * 20) == "0" * 24 + "ab" * 20
    assert af.encode_arg("uint256", "255") == "0" * 62 + "ff"
    assert af.encode_arg("int256", "-1") == "f" * 64
    assert af.decode_output("uint8", "0x" + format(18, "064x")) == "18"
    assert af.decode_output("int256", "0x" + "f" * 64) == "-1"
    assert af.decode_output("string", "0x" + "4142430000".ljust(64, "0")) == "ABC"
    assert af.decode_output("string", "0x12") is None
