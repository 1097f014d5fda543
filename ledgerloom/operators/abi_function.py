"""One SQL function per ABI for read-only contract calls.

``register_abi_function(spark, "erc20", transport)`` makes ``erc20('<address> <function>
<args...>')`` available in SQL: parts are separated by single spaces and the function
name must match the ABI exactly. The calldata is the function selector followed by the
ABI-encoded static arguments; the reply is decoded by the function's output type and
returned as text (NULL on revert). The function is vectorised (Arrow batches) and
marked non-deterministic, so the optimizer never calls it twice for one row.

``register_answered_function`` makes the same function over stored call replies. That one
is plain SQL, so a query that uses it joins the replies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.functions import hexcodec as hx
from ledgerloom.functions.keccak import function_selector
from ledgerloom.operators.calls import reply_string
from ledgerloom.operators.common import latest_per_key
from ledgerloom.operators.decode import Param, abi_value, load_abi
from ledgerloom.sources.rpc import Transport


def _view_functions(abi: list[dict]) -> dict[str, dict]:
    return {
        f["name"]: f for f in abi
        if f.get("type") == "function" and f.get("stateMutability") in ("view", "pure")
    }


def _prototype(fn: dict) -> str:
    return f"{fn['name']}({','.join(i['type'] for i in fn['inputs'])})"


def encode_arg(kind: str, text: str) -> str:
    """One static ABI argument as 64 hex digits."""
    if kind == "address":
        return text.lower().removeprefix("0x").rjust(64, "0")
    if kind == "bool":
        return ("1" if text.lower() in ("true", "1") else "0").rjust(64, "0")
    if kind.startswith("uint"):
        return format(int(text, 0), "x").rjust(64, "0")
    if kind.startswith("int"):
        return format(int(text, 0) % (1 << 256), "x").rjust(64, "0")
    if kind.startswith("bytes") and kind != "bytes":
        return text.lower().removeprefix("0x").ljust(64, "0")
    raise ValueError(f"unsupported argument type {kind}")


def decode_output(kind: str, result: str | None) -> str | None:
    """A reply decoded by its output type, as text; NULL when absent or malformed."""
    if result is None:
        return None
    h = result.lower().removeprefix("0x")
    if len(h) < 64:
        return None
    first = h[:64]
    if kind == "string":
        if len(h) == 64:
            raw = bytes.fromhex(first).split(b"\x00", 1)[0]
        else:
            off = int(first, 16) * 2
            if off + 64 > len(h):
                return None
            n = int(h[off:off + 64], 16)
            if off + 64 + 2 * n > len(h):
                return None
            raw = bytes.fromhex(h[off + 64:off + 64 + 2 * n])
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return None
    if kind.startswith("uint"):
        return str(int(first, 16))
    if kind.startswith("int"):
        v = int(first, 16)
        return str(v - (1 << 256) if v >> 255 else v)
    if kind == "address":
        return "0x" + first[-40:]
    if kind == "bool":
        return "true" if int(first, 16) else "false"
    return "0x" + h


def abi_call_udf(
    abi_name: str, transport: Transport, block: str | int = "latest",
    abi: list[dict] | None = None, batch_size: int = 100,
):
    """The vectorised, non-deterministic call function of one ABI.

    Selectors and argument types are resolved on the driver, so the function shipped
    to executors holds only plain data.
    """
    signatures = {
        name: (function_selector(_prototype(fn)), [i["type"] for i in fn["inputs"]],
               fn["outputs"][0]["type"] if fn["outputs"] else "bytes")
        for name, fn in _view_functions(abi if abi is not None else load_abi(abi_name)).items()
    }
    tag = hex(block) if isinstance(block, int) else block

    def requests(texts: list[str]) -> list[tuple[int, dict | None, str | None]]:
        out = []
        for i, text in enumerate(texts):
            parts = text.split(" ") if isinstance(text, str) else []
            sig = signatures.get(parts[1]) if len(parts) >= 2 else None
            if sig is None or len(parts) - 2 != len(sig[1]):
                out.append((i, None, None))
                continue
            data = sig[0] + "".join(encode_arg(kind, arg) for kind, arg in zip(sig[1], parts[2:]))
            req = {"jsonrpc": "2.0", "id": i, "method": "eth_call", "params": [{"to": parts[0], "data": data}, tag]}
            out.append((i, req, sig[2]))
        return out

    @pandas_udf("string")
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values: list[str | None] = [None] * len(texts)
            plan = requests(texts.tolist())
            live = [p for p in plan if p[1] is not None]
            for start in range(0, len(live), batch_size):
                chunk = live[start:start + batch_size]
                replies = {r["id"]: r for r in transport([p[1] for p in chunk])}
                for i, _, kind in chunk:
                    reply = replies.get(i, {})
                    values[i] = None if reply.get("error") else decode_output(kind, reply.get("result"))
            yield pd.Series(values, dtype="object")

    return call.asNondeterministic()


def register_abi_function(
    spark: SparkSession, abi_name: str, transport: Transport, block: str | int = "latest",
    name: str | None = None, abi: list[dict] | None = None, batch_size: int = 100,
) -> str:
    """Register the SQL function for one ABI; returns its name."""
    fname = name or abi_name
    spark.udf.register(fname, abi_call_udf(abi_name, transport, block, abi, batch_size))
    return fname


def _answered(abi: list[dict], replies: DataFrame) -> DataFrame:
    """The latest successful reply to each call, as rows (call, value) of text."""
    replies = replies.where("error is null").withColumns(
        {"contract_address": F.lower("contract_address"), "call_data": F.lower("call_data")}
    )
    latest = latest_per_key(
        replies, ["contract_address", "call_data"], [F.col(c).desc() for c in ("block_number", "attempt", "replied_at")]
    )
    data, result = hx.strip_hex("call_data"), hx.strip_hex("result")

    def text_of(kind: str, digits: Column, word: int = 0) -> Column:
        return abi_value(Param("", kind), digits, word).cast("string")

    calls, values = [], []
    for name, fn in _view_functions(abi).items():
        args = [i["type"] for i in fn["inputs"]]
        made = (F.substr(data, F.lit(1), F.lit(8)) == function_selector(_prototype(fn)).removeprefix("0x")) & (
            F.length(data) == 8 + 64 * len(args)
        )
        words = F.substr(data, F.lit(9), F.length(data))
        parts = [F.col("contract_address"), F.lit(name), *(text_of(kind, words, k) for k, kind in enumerate(args))]
        kind = fn["outputs"][0]["type"]
        value = reply_string(F.col("result")) if kind == "string" else text_of(kind, result)
        calls.append(F.when(made, F.concat_ws(" ", *parts)))
        values.append(F.when(made, value))
    return latest.select(F.coalesce(*calls).alias("call"), F.coalesce(*values).alias("value")).where("call is not null")


def register_answered_function(
    spark: SparkSession, abi_name: str, replies: DataFrame, name: str | None = None, abi: list[dict] | None = None
) -> str:
    """Register the SQL function of one ABI over stored call replies; returns its name.

    Hex text in the argument may be in any case. A call without a successful reply is NULL.
    """
    fname = name or abi_name
    _answered(abi if abi is not None else load_abi(abi_name), replies).createOrReplaceTempView(f"{fname}_answers")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {fname}(request STRING) RETURNS STRING
        RETURN (SELECT max(value) FROM {fname}_answers 
                WHERE call = array_join(transform(split(request, ' '), x -> if(lower(x) LIKE '0x%', lower(x), x)), ' '))""")
    return fname
