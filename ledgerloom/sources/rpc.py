"""JSON-RPC ingestion: raw blocks, receipts and read-only contract calls.

Requests are built and answered inside Spark tasks (``mapInPandas`` over block
numbers or call rows), one batched request per group of blocks or calls, so fetch
parallelism is the number of partitions. A transport is any picklable callable that
takes a list of JSON-RPC request dicts and returns the replies (in any order; replies
are matched by ``id``). :class:`HttpTransport` posts batches to one or more endpoints with retries, waiting
between attempts and failing over to the next endpoint; when every attempt fails the task
fails, and Spark retries it, rather than turning the error into NULL data.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

Transport = Callable[[list[dict]], list[dict]]

RAW_BLOCK_SCHEMA = (
    "block_date date, block_number bigint, block_time timestamp, updated_time timestamp, "
    "transactions string, number_tx int"
)
RAW_RECEIPT_SCHEMA = (
    "block_date date, block_number bigint, block_time timestamp, updated_time timestamp, "
    "block_receipt string, number_tx int, number_logs int"
)
CALL_REPLY_SCHEMA = (
    "contract_address string, call_data string, block_number bigint, attempt int, "
    "replied_at timestamp, result string, error string"
)


class RpcError(RuntimeError):
    """A transport-level failure (timeouts, HTTP errors, malformed replies)."""


class HttpTransport:
    """Batched JSON-RPC over HTTP with retries, waits and endpoint failover."""

    def __init__(self, endpoints: Sequence[str], max_retry: int = 3, wait_ms: int = 500, timeout_s: float = 30.0):
        if not endpoints:
            raise ValueError("at least one endpoint is needed")
        self.endpoints = list(endpoints)
        self.max_retry = max_retry
        self.wait_ms = wait_ms
        self.timeout_s = timeout_s

    def post(self, endpoint: str, batch: list[dict]) -> list[dict]:
        body = json.dumps(batch).encode()
        req = urllib.request.Request(endpoint, data=body, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            reply = json.loads(resp.read())
        if isinstance(reply, dict):
            reply = [reply]
        return reply

    def __call__(self, batch: list[dict]) -> list[dict]:
        return with_retries(self.post, self.endpoints, batch, self.max_retry, self.wait_ms)


def with_retries(
    post: Callable[[str, list[dict]], list[dict]],
    endpoints: Sequence[str],
    batch: list[dict],
    max_retry: int,
    wait_ms: int,
) -> list[dict]:
    """Send ``batch`` through ``post``, rotating endpoints, up to ``max_retry`` rounds.

    A reply counts only when every request id is answered; JSON-RPC errors inside a
    reply (such as a revert) are answers, not failures.
    """
    wanted = {r["id"] for r in batch}
    last: Exception | None = None
    for attempt in range(max_retry * len(endpoints)):
        endpoint = endpoints[attempt % len(endpoints)]
        try:
            reply = post(endpoint, batch)
            got = {r.get("id") for r in reply}
            if wanted <= got:
                return reply
            last = RpcError(f"{endpoint} answered {len(got & wanted)} of {len(wanted)} requests")
        except Exception as exc:  # transport failures of any kind are retried
            last = exc
        time.sleep(wait_ms / 1000.0)
    raise RpcError(f"no endpoint answered after {max_retry} rounds: {last}")


def _rpc(method: str, params: list, rid: int) -> dict:
    return {"jsonrpc": "2.0", "id": rid, "method": method, "params": params}


def _by_id(replies: list[dict]) -> dict:
    return {r["id"]: r for r in replies}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _block_row(number: int, block: dict, fetched: datetime) -> dict:
    ts = datetime.fromtimestamp(int(block["timestamp"], 16), timezone.utc).replace(tzinfo=None)
    return {
        "block_date": ts.date(), "block_number": number, "block_time": ts, "updated_time": fetched,
        "transactions": json.dumps(block, separators=(",", ":")), "number_tx": len(block.get("transactions") or []),
    }


def _chunks(seq: list, size: int) -> Iterator[list]:
    for i in range(0, len(seq), size):
        yield seq[i:i + size]


def fetch_blocks(
    spark: SparkSession, lo: int, hi: int, transport: Transport,
    blocks_per_task: int = 300, batch_size: int = 50,
) -> DataFrame:
    """Raw block rows for ``[lo, hi]`` via ``eth_getBlockByNumber`` with full transactions.

    Blocks the node does not know yet (NULL result) yield no row.
    """
    tasks = max(1, -(-(hi - lo + 1) // blocks_per_task))
    numbers = spark.range(lo, hi + 1, numPartitions=tasks).withColumnRenamed("id", "block_number")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for chunk in _chunks(pdf["block_number"].tolist(), batch_size):
                requests = [_rpc("eth_getBlockByNumber", [hex(n), True], i) for i, n in enumerate(chunk)]
                replies = _by_id(transport(requests))
                fetched = _utc_now()
                rows = []
                for i, n in enumerate(chunk):
                    reply = replies[i]
                    if reply.get("error"):
                        raise RpcError(f"block {n}: {reply['error']}")
                    if reply.get("result") is not None:
                        rows.append(_block_row(n, reply["result"], fetched))
                if rows:
                    yield pd.DataFrame(rows)

    return numbers.mapInPandas(fetch, RAW_BLOCK_SCHEMA)


def fetch_receipts(raw_blocks: DataFrame, transport: Transport, batch_size: int = 50) -> DataFrame:
    """Raw receipt rows, one per block of ``raw_blocks``, via ``eth_getBlockReceipts``.

    Blocks whose receipts the node does not return yet yield no row.
    """
    blocks = raw_blocks.select("block_date", "block_number", "block_time").dropDuplicates(["block_number"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = pdf.to_dict("records")
            for chunk in _chunks(records, batch_size):
                requests = [_rpc("eth_getBlockReceipts", [hex(int(r["block_number"]))], i) for i, r in enumerate(chunk)]
                replies = _by_id(transport(requests))
                fetched = _utc_now()
                rows = []
                for i, r in enumerate(chunk):
                    reply = replies[i]
                    if reply.get("error"):
                        raise RpcError(f"receipts of block {r['block_number']}: {reply['error']}")
                    receipts = reply.get("result")
                    if receipts is None:
                        continue
                    rows.append({
                        "block_date": r["block_date"], "block_number": int(r["block_number"]),
                        "block_time": r["block_time"], "updated_time": fetched,
                        "block_receipt": json.dumps(receipts, separators=(",", ":")),
                        "number_tx": len(receipts),
                        "number_logs": sum(len(x.get("logs") or []) for x in receipts),
                    })
                if rows:
                    yield pd.DataFrame(rows)

    return blocks.mapInPandas(fetch, RAW_RECEIPT_SCHEMA)


def call_contracts(calls: DataFrame, transport: Transport, batch_size: int = 100) -> DataFrame:
    """Reply rows for ``calls`` (``contract_address, call_data, block_number``) via ``eth_call``.

    A revert is an answer: the row carries the error text and a NULL result. Calls are
    made once per distinct call; ``repartition`` upstream sets the call parallelism.
    """
    distinct = calls.select("contract_address", "call_data", "block_number").distinct()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = pdf.to_dict("records")
            for chunk in _chunks(records, batch_size):
                requests = [
                    _rpc("eth_call", [{"to": r["contract_address"], "data": r["call_data"]}, hex(int(r["block_number"]))], i)
                    for i, r in enumerate(chunk)
                ]
                replies = _by_id(transport(requests))
                at = _utc_now()
                rows = []
                for i, r in enumerate(chunk):
                    reply = replies[i]
                    err = reply.get("error")
                    rows.append({
                        "contract_address": r["contract_address"], "call_data": r["call_data"],
                        "block_number": int(r["block_number"]), "attempt": 1, "replied_at": at,
                        "result": None if err else reply.get("result"),
                        "error": (err.get("message") if isinstance(err, dict) else str(err)) if err else None,
                    })
                yield pd.DataFrame(rows)

    return distinct.mapInPandas(call, CALL_REPLY_SCHEMA)
