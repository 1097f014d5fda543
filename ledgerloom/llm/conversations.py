"""Repairs conversations so that user and assistant speak in turns.

A repaired conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Turns are kept, given another role, deleted or inserted, at the least
cost. For this search a turn is one symbol: its role and its fault. Equal symbols in a row
form a run, and a run is a power of one small min-plus matrix over four states, so long runs
cost a few products of cached powers. The edits follow in a second walk over the runs.

Spark sorts the turns of each conversation and streams them through the tasks; a task holds
the symbols and edits of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What was said last: nothing, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_EXPECTED = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {
    "s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT},
}
Vector = tuple[float, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, float, int]]:
    """What can be done with a turn, as (edit, cost, next state), in the order of the letters."""
    edits = [("D", DELETE, state)]
    if symbol != "d":
        more = TRUNCATED if symbol.isupper() else 0
        if state in (kept := _KEPT.get(symbol.lower(), {})):
            edits.append(("K", more, kept[state]))
        edits.append(("R", REROLE + more, _EXPECTED[state]))
    return edits


class Planner:
    """Cheapest edits for sequences of symbols; powers and choices are kept for later ones.

    Symbols are the initial of the role (``x`` for other roles), as a capital if the text is
    truncated, or ``d`` for a turn that has to go.
    """

    def __init__(self) -> None:
        self.powers: dict[str, list[list[Vector]]] = {}
        self.choices: dict[tuple, tuple[str, int]] = {}
        self.steps: dict[tuple[str, Vector], Vector] = {}

    def power(self, symbol: str, k: int) -> list[Vector]:
        """The transition of 2 ** k turns of one symbol, insertions before them included."""
        known = self.powers.setdefault(symbol, [])
        if not known:
            first = [[inf] * 4 for _ in range(4)]
            for start in range(4):
                state, spent = start, 0
                for _ in range(3):
                    for _, cost, to in _edits(symbol, state):
                        first[start][to] = min(first[start][to], spent + cost)
                    state, spent = _EXPECTED[state], spent + INSERT
            known.append([tuple(row) for row in first])
        while len(known) <= k:
            m = known[-1]
            known.append([tuple(min(row[j] + m[j][i] for j in range(4)) for i in range(4)) for row in m])
        return known[k]

    def advance(self, symbol: str, turns: int, after: Vector) -> Vector:
        """Cost from each state before a run, given the cost from each state after it."""
        for k in range(turns.bit_length()):
            if turns >> k & 1:
                after = tuple(min(map(sum, zip(row, after, strict=True))) for row in self.power(symbol, k))
        return after

    def inside(self, symbol: str, turns: int, after: Vector) -> list[Vector]:
        """Costs after each turn of a run, less their minimum; only few such vectors occur."""
        low = min(after)
        vectors = [tuple(v - low for v in after)]
        for _ in range(turns - 1):
            key = (symbol, vectors[-1])
            if key not in self.steps:
                step = self.advance(symbol, 1, vectors[-1])
                self.steps[key] = tuple(v - min(step) for v in step)
            vectors.append(self.steps[key])
        return vectors[::-1]

    def choose(self, symbol: str, state: int, after: Vector) -> tuple[str, int]:
        """Edits up to and with one turn, and the state after it; of equal cost, the least letter."""
        key = (symbol, state, after)
        if key not in self.choices:
            before, edits, to = self.advance(symbol, 1, after), "", None
            while to is None:
                options = [(edit, cost + after[end], end) for edit, cost, end in _edits(symbol, state)]
                options.append(("I", INSERT + before[_EXPECTED[state]], None))
                edit, _, to = min((o for o in options if o[1] == before[state]), key=lambda o: o[0])
                edits, state = edits + edit, _EXPECTED[state]
            self.choices[key] = edits, to
        return self.choices[key]

    def plan(self, symbols: str) -> tuple[int, str]:
        """Cost and edits that repair a conversation: Keep, Rerole, Delete and Insert."""
        runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
        ends = [(0.0, 2.0 * INSERT, 1.0 * INSERT, 0.0)]
        for symbol, turns in reversed(runs):
            ends.append(self.advance(symbol, turns, ends[-1]))
        cost, state, edits = ends.pop()[_START], _START, []
        for symbol, turns in runs:
            for after in self.inside(symbol, turns, ends.pop()):
                more, state = self.choose(symbol, state, after)
                edits.append(more)
        return int(cost), "".join(edits) + "I" * {_SYSTEM: 2, _USER: 1}.get(state, 0)


def mark_faults(turns: DataFrame) -> DataFrame:
    """Turns in their order (``place`` from 1), with ``fault`` and ``symbol``.

    A turn is blank, or a duplicate (role and text occurred earlier in the conversation), or
    truncated (no full stop, exclamation or question mark at its end); the first that holds counts.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.where("conv_id is not null").repartition("conv_id").withColumn("place", F.row_number().over(order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    body, initial = F.rtrim("text", F.lit(WHITE_SPACE)), F.left("role", F.lit(1))
    fault = F.when(body == "", "blank").when(F.col("_again"), "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return placed.withColumn("_again", again).withColumn("fault", fault).drop("_again").withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    )


def _streamed(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``df`` with its rows passed through ``work`` in the order of each partition."""
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [kinds.get(field.split()[1]) for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            columns = zip(*waiting, strict=True) if waiting else [[] for _ in names]
            return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for row in work(rows):
            waiting.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, str))
            if size > 4 << 20:
                yield packed()
                waiting, size = [], 0
        yield packed()

    return df.mapInArrow(run, schema)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """Cost and edits (``audit``) for each conversation of ``mark_faults``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        planner = Planner()
        for conversation, turns in groupby(rows, key=lambda r: r[0]):
            yield conversation, *planner.plan("".join(symbol for _, symbol in turns))

    kind = marked.schema["conv_id"].dataType.simpleString().replace("bigint", "long")
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "symbol")
    return _streamed(ordered, work, f"conv_id {kind}, cost long, audit string")


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place, role, text.

    The turns of a conversation lie in one partition, in order.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, key=lambda r: r[0]):
            edits, place, state = iter(next(turns)[3]), 0, _START
            for edit in edits:
                role, text = next(turns)[2:] if edit != "I" else (None, "")
                if edit == "D":
                    continue
                state = _KEPT[role[0]][state] if edit == "K" else _EXPECTED[state]
                place += 1
                yield conversation, place, role if edit == "K" else _NAMES[state], text

    kind = marked.schema["conv_id"].dataType.simpleString().replace("bigint", "long")
    edits = plans.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(marked.select("conv_id", "place", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return _streamed(both, work, f"conv_id {kind}, place int, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text``, a line for each turn, of conversations from ``apply_repairs``."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for _, place, role, text in turns:
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    kind = repaired.schema["conv_id"].dataType.simpleString().replace("bigint", "long")
    return _streamed(repaired, work, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text of each of the ``conversations``.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as one space, null
    turns come first, and equal turn numbers go by role and text. ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles don't follow each other. A conversation
    without turns has zeros, no edits and the digest of an empty text. Rows with a null
    conv_id are left out.
    """
    marked = mark_faults(turns)
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("place")), F.left("role", F.lit(1)))
    facts = marked.withColumn("pair", pair).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    plans = plan_repairs(marked)
    digests = conversation_digests(apply_repairs(marked, plans))
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    report = ids.join(facts, "conv_id", "left").join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
