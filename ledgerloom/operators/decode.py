"""Decoding contract event logs with an ABI.

A decoded table is named ``<abi>_evt_<event>`` and has seven envelope columns
(``block_date, block_number, block_time, updated_time, contract_address, tx_hash,
evt_index``) followed by one column per event parameter, names kept as in the ABI.

A log matches an event when ``topic1`` is the Keccak-256 of the canonical signature
(compared ignoring case), exactly the indexed parameters fill the following topics, and
the data holds at least every head word. So an NFT ``Transfer`` (same signature as the
ERC-20 one, but a fourth topic and no data) never decodes as a token transfer.

Decoding is a projection of built-in expressions; no Python runs per row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hexcodec as hx
from ledgerloom.functions.keccak import signature_hash
from ledgerloom.operators.common import latest_per_key
from ledgerloom.operators.coverage import filter_committed

ABI_DIR = Path(__file__).resolve().parent.parent / "abi"

ENVELOPE = [
    "block_date",
    "block_number",
    "block_time",
    "updated_time",
    "contract_address",
    "tx_hash",
    "evt_index",
]

@dataclass(frozen=True)
class Param:
    """A parameter of an ABI: a plain type, a list (``T[]``, ``T[2]``) or a tuple."""

    name: str
    type: str
    indexed: bool = False
    components: tuple[Param, ...] = ()

    @classmethod
    def parse(cls, entry: dict) -> Param:
        parts = tuple(cls.parse(c) for c in entry.get("components", ()))
        return cls(entry["name"], entry["type"], bool(entry.get("indexed")), parts)

    @property
    def canonical(self) -> str:
        """The type as signatures write it, tuples spelled out."""
        if not self.components:
            return self.type
        return f"({','.join(c.canonical for c in self.components)}){self.type.removeprefix('tuple')}"

    @property
    def item(self) -> Param | None:
        """What a list holds; None for other types."""
        return replace(self, type=self.type[: self.type.rindex("[")]) if self.type.endswith("]") else None

    @property
    def length(self) -> int | None:
        """The number of items of a fixed-size list."""
        size = self.type[self.type.rindex("[") + 1 : -1] if self.item else ""
        return int(size) if size else None

    @property
    def dynamic(self) -> bool:
        """Whether the value lies behind an offset instead of in place."""
        if self.item:
            return self.length is None or self.item.dynamic
        return self.type in ("string", "bytes") or any(c.dynamic for c in self.components)

    @property
    def words(self) -> int:
        """How many 32-byte words the parameter takes in place."""
        if self.dynamic:
            return 1
        if self.item:
            return self.length * self.item.words
        return sum(c.words for c in self.components) if self.components else 1


@dataclass(frozen=True)
class EventSpec:
    """One ABI event: the ABI it belongs to, its name and parameters."""

    abi: str
    name: str
    params: tuple[Param, ...]

    @property
    def signature(self) -> str:
        return f"{self.name}({','.join(p.canonical for p in self.params)})"

    @property
    def topic0(self) -> str:
        return signature_hash(self.signature)

    @property
    def table_name(self) -> str:
        return f"{self.abi}_evt_{self.name.lower()}"

    @property
    def indexed(self) -> list[Param]:
        return [p for p in self.params if p.indexed]

    @property
    def head(self) -> list[Param]:
        return [p for p in self.params if not p.indexed]


def load_abi(name: str, path: str | Path | None = None) -> list[dict]:
    """An ABI as parsed JSON: a bundled one by name, or any file by path."""
    source = Path(path) if path else ABI_DIR / f"{name}.json"
    return json.loads(source.read_text())


def event_spec(abi_name: str, event: str, abi: list[dict] | None = None) -> EventSpec:
    """The named event of an ABI."""
    entries = abi if abi is not None else load_abi(abi_name)
    for entry in entries:
        if entry.get("type") == "event" and entry.get("name") == event:
            return EventSpec(abi_name, event, tuple(Param.parse(i) for i in entry["inputs"]))
    raise KeyError(f"event {event} not in ABI {abi_name}")


def latest_logs(logs: DataFrame, events: Sequence[EventSpec] = ()) -> DataFrame:
    """One log per ``(tx_hash, index)``, with the latest ``updated_time``.

    Hashes are lower-cased in place and rows are hash-partitioned by transaction, which the
    latest-version window reuses and which later joins to transactions reuse too. If only
    some events are wanted, logs of others travel without their topics and data.
    """
    if events:
        wanted = F.lower("topic1").isin(*[e.topic0 for e in events])
        logs = logs.withColumns({c: F.when(wanted, F.col(c)) for c in ("topic1", "topic2", "topic3", "topic4", "data")})
    keyed = logs.withColumn("tx_hash", F.lower("tx_hash")).repartition("tx_hash")
    return latest_per_key(keyed, ["tx_hash", "index"], [F.col("updated_time").desc()])


def prepare_logs(
    logs: DataFrame, commits: DataFrame, table: str = "chain_logs", events: Sequence[EventSpec] = ()
) -> DataFrame:
    """The latest version of each committed log (see :func:`latest_logs`).

    The committed-range filter is applied first so it reaches the Parquet scan.
    """
    return latest_logs(filter_committed(logs, commits, table), events)


def match_condition(spec: EventSpec) -> Column:
    """Whether a log row is an occurrence of ``spec``."""
    n_indexed = len(spec.indexed)
    cond = F.lower(F.col("topic1")) == F.lit(spec.topic0)
    for k in range(2, 5):
        topic = F.col(f"topic{k}")
        cond = cond & (topic.isNotNull() if k - 2 < n_indexed else topic.isNull())
    data_digits = F.length(hx.strip_hex(F.col("data")))
    return cond & (data_digits >= 64 * sum(p.words for p in spec.head))


def _static_value(kind: str, w: Column) -> Column:
    if kind == "address":
        return F.concat(F.lit("0x"), F.substr(F.lower(w), F.lit(25), F.lit(40)))
    if kind == "bool":
        return hx.uint_text(w) != "0"
    if kind.startswith("uint"):
        return hx.uint_text(w)
    if kind.startswith("int"):
        return hx.int_text(w)
    if kind.startswith("bytes"):
        size = int(kind[5:])
        return F.concat(F.lit("0x"), F.substr(F.lower(w), F.lit(1), F.lit(2 * size)))
    raise ValueError(f"unsupported ABI type {kind}")


def _items(text: Column, width: int) -> Column:
    """Text cut into pieces of ``width`` characters, in one pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(.{{{width}}})"), F.lit(1))


def abi_value(p: Param, data: Column | hx.Pages, at: int = 0) -> Column:
    """The parameter whose place in ``data`` starts at word ``at``.

    ``data`` is the hex digits of the enclosing tuple, from its first word on. Lists become
    arrays and tuples structs. A value that runs past the data is NULL, and so is a list
    with such an item; a list inside another one is NULL on its own.
    """
    size = 64 * p.words
    place = hx.piece(data, F.lit(64 * at), F.lit(size))
    if p.dynamic:
        return _behind_offset(p, data, place)
    if p.item:
        return F.transform(_items(F.when(F.length(place) == size, place), 64 * p.item.words), lambda text: abi_value(p.item, text))
    return _tuple_value(p, place) if p.components else _static_value(p.type, place)


def _tuple_value(p: Param, inner: Column) -> Column:
    values, word = [], 0
    for c in p.components:
        values.append(abi_value(c, inner, word).alias(c.name))
        word += c.words
    return F.when(F.length(inner) >= 64 * word, F.struct(*values))


def _behind_offset(p: Param, data: Column | hx.Pages, offset: Column, base: Column | int = 0) -> Column:
    """A dynamic parameter, given the word with its offset from digit ``base`` of ``data``.

    Inner values are read where they lie in ``data``, so a long list isn't copied for each item.
    """
    if p.type == "string":
        return hx.abi_string(data, offset, base)
    if p.type == "bytes":
        return F.concat(F.lit("0x"), hx.abi_dynamic_bytes(data, offset, base))
    if not p.item:
        return _tuple_value(p, hx.abi_tail(data, offset, base))
    if not p.item.dynamic:
        return F.transform(_items(hx.abi_list_items(data, offset, 64 * p.item.words, base), 64 * p.item.words), lambda text: abi_value(p.item, text))
    if p.length is None:  # offsets of the items follow the length, and count from there
        offsets = _items(hx.abi_list_items(data, offset, 64, base), 64)
        return hx.let(hx.abi_place(data, offset, base) + 64, lambda start: _dynamic_items(p.item, data, offsets, start))

    def fixed(start: Column) -> Column:
        words = hx.piece(data, start, F.lit(64 * p.length))
        return _dynamic_items(p.item, data, _items(F.when(F.length(words) == 64 * p.length, words), 64), start)

    return hx.let(hx.abi_place(data, offset, base), fixed)


def _dynamic_items(item: Param, data: Column | hx.Pages, offsets: Column, start: Column) -> Column:
    if item.type not in ("string", "bytes"):
        return F.transform(offsets, lambda word: _behind_offset(item, data, word, start))
    found = F.transform(offsets, lambda word: hx.abi_dynamic_bytes(data, word, start))
    value = hx.hex_utf8 if item.type == "string" else lambda digits: F.concat(F.lit("0x"), digits)
    return hx.let(found, lambda all_digits: F.when(~F.exists(all_digits, F.isnull), F.transform(all_digits, value)))


def _with_digits(logs: DataFrame, spec: EventSpec) -> DataFrame:
    """Logs with ``data`` stripped of its prefix, also in pages if values lie behind offsets."""
    logs = logs.withColumn("data", hx.strip_hex("data"))
    return logs.withColumn("_pages", hx.Pages.cut(F.col("data"))) if any(p.dynamic for p in spec.head) else logs


def _param_columns(spec: EventSpec) -> list[Column]:
    """One column per parameter, from logs with their digits (see :func:`_with_digits`)."""
    data = hx.Pages.of("_pages") if any(p.dynamic for p in spec.head) else F.col("data")
    cols = []
    topic_no = 2
    word = 0
    for p in spec.params:
        if p.indexed:
            topic = hx.strip_hex(F.col(f"topic{topic_no}"))
            topic_no += 1
            if p.dynamic or p.item or p.components:  # only the hash of such values is logged
                value = F.concat(F.lit("0x"), topic)
            elif p.type == "address":
                value = hx.topic_address(F.col(f"topic{topic_no - 1}"))
            else:
                value = _static_value(p.type, F.lpad(topic, 64, "0"))
        else:
            value = abi_value(p, data, word)
            word += p.words
        cols.append(value.alias(p.name))
    return cols


def envelope_columns() -> list[Column]:
    return [
        F.col("block_date"),
        F.col("block_number"),
        F.col("block_time"),
        F.current_timestamp().alias("updated_time"),
        F.lower(F.col("contract_address")).alias("contract_address"),
        F.col("tx_hash"),
        F.col("index").cast("int").alias("evt_index"),
    ]


def decode_event(logs: DataFrame, spec: EventSpec, *more: str) -> DataFrame:
    """Decode the occurrences of one event from prepared logs; ``more`` columns of the log go along."""
    matching = _with_digits(logs.where(match_condition(spec)), spec)
    return matching.select(*envelope_columns(), *_param_columns(spec), *more)


def tag_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Logs that match any of ``specs``, with the matching table name in ``event_name``.

    One filter on ``topic1`` keeps the scan narrow; each log matches at most one event
    since the conditions differ in signature hash or topic count.
    """
    name = F.lit(None).cast("string")
    for spec in reversed(specs):
        name = F.when(match_condition(spec), F.lit(spec.table_name)).otherwise(name)
    topics = [s.topic0 for s in specs]
    return logs.where(F.lower(F.col("topic1")).isin(*topics)).withColumn("event_name", name).where(
        F.col("event_name").isNotNull()
    )


def decode_tagged(tagged: DataFrame, spec: EventSpec) -> DataFrame:
    """Decode one event from logs already tagged by :func:`tag_events`."""
    return _with_digits(tagged.where(F.col("event_name") == spec.table_name), spec).select(
        *envelope_columns(), *_param_columns(spec)
    )


ERC20_TRANSFER = event_spec("erc20", "Transfer")
ERC20_APPROVAL = event_spec("erc20", "Approval")
POOL_SWAP = event_spec("pool", "Swap")
BOARD_NOTE = event_spec("board", "Note")
BOARD_DIGEST = event_spec("board", "Digest")
GRANT_ALLOTMENT = event_spec("grants", "Allotment")
KNOWN_EVENTS = [ERC20_TRANSFER, ERC20_APPROVAL, POOL_SWAP, BOARD_NOTE]


def union_decoded(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack decoded tables by column name, tagging each row with its event name.

    Columns an event lacks are NULL; no row is dropped or merged.
    """
    out = None
    for name, df in tables.items():
        tagged = df.withColumn("event_name", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
