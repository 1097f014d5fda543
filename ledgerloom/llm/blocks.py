"""Blocks of documents that ask questions of all documents.

Some operators need, for each word or window of a text, a fact about the whole corpus
(has it occurred before, how often, what is its encoding). A row for each word would
move many times the size of the text. Here documents travel in compressed blocks; a
block asks about each of its distinct keys once, in sorted and compressed form, and the
answers come back in the same order:

1. ``pack`` turns documents into blocks and deals them out once.
2. ``consult`` sends each block's questions to shards by key and collects the answers.
3. ``resolve`` brings answers and blocks together again.

Memory of a task is bounded by one block or by one shard. A key that occurs in very many
documents is asked about once a block, so no shard is hot. Raise
``spark.sql.shuffle.partitions`` with the input, as for any shuffle.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from ledgerloom.llm.textarrays import release_memory, releasing, slices, text_bytes

BLOCK_BYTES = 8 << 20  # text of a block


def squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; bytes of equal weight lie together, as they are alike."""
    parts = []
    for a in arrays:
        planes = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()
        parts.append((a.dtype.str, len(a), pa.compress(planes, codec="zstd", asbytes=True)))
    return pickle.dumps(parts)


def expand(data: bytes) -> list[np.ndarray]:
    """The arrays that ``squeeze`` was given."""
    arrays = []
    for kind, n, packed in pickle.loads(data):
        size = np.dtype(kind).itemsize
        planes = pa.decompress(packed, decompressed_size=n * size, codec="zstd", asbytes=True)
        flat = np.frombuffer(planes, np.uint8).reshape(size, n).T
        arrays.append(np.ascontiguousarray(flat).view(kind).reshape(n))
    return arrays


def squeeze_sorted(keys: np.ndarray, *arrays: np.ndarray) -> bytes:
    """As ``squeeze``; the first array is sorted and stored as differences."""
    return squeeze(np.diff(keys, prepend=keys.dtype.type(0)), *arrays)


def expand_sorted(data: bytes) -> list[np.ndarray]:
    """The arrays that ``squeeze_sorted`` was given."""
    steps, *rest = expand(data)
    return [np.cumsum(steps, dtype=steps.dtype), *rest]


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's share of sorted 64-bit hashes starts, and the last one ends."""
    edges = np.array([(s << 64) // shards for s in range(1, shards)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def pack(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with all their columns as rows (block, rows), dealt out by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for i, j in slices(text_bytes(batch[text])[1], block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(i, j - i))
                rows = sink.getvalue().to_pybytes()
                key = int.from_bytes(hashlib.blake2b(rows, digest_size=8).digest(), "little", signed=True)
                yield pa.record_batch({"block": pa.array([key], pa.int64()), "rows": pa.array([rows], pa.binary())})

    return docs.mapInArrow(releasing(run), "block long, rows binary").repartition("block")


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows of a partition in tables of at most ``limit`` bytes of text."""
    for batch in batches:
        for i, j in slices(text_bytes(batch[text])[1], limit):
            yield pa.Table.from_batches([batch.slice(i, j - i)])


def unpack(rows: pa.Scalar) -> pa.Table:
    """The documents of one block."""
    return pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()


def consult(
    blocks: DataFrame,
    ask: Callable[[pa.Table, int], Sequence[bytes]],
    answer: Callable[[list[bytes]], Sequence[bytes]],
) -> DataFrame:
    """Rows (block, shard, answer): what the shards reply to each block's questions.

    ``ask`` turns the documents of a block into one question for each of the given number
    of shards. ``answer`` gets all questions of a shard and returns one reply to each.
    """
    shards = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"], batch["rows"], strict=True):
                yield pa.record_batch({
                    "shard": pa.array(np.arange(shards, dtype=np.int32)),
                    "block": pa.array([block.as_py()] * shards, pa.int64()),
                    "question": pa.array(ask(unpack(rows), shards), pa.binary()),
                })

    def answering(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.Table.from_batches(list(batches), pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("question", pa.binary())]))
        if asked.num_rows:
            replies = answer(asked["question"].to_pylist())
            yield from pa.table({
                "block": asked["block"], "shard": asked["shard"], "answer": pa.array(replies, pa.binary()),
            }).combine_chunks().to_batches()

    asked = blocks.mapInArrow(releasing(asking), "shard int, block long, question binary")
    return asked.repartitionById(shards, "shard").mapInArrow(releasing(answering), "block long, shard int, answer binary")


def resolve(
    blocks: DataFrame,
    answers: DataFrame,
    finish: Callable[[pa.Table, list[bytes]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Results of ``finish``, called with each block's documents and its answers by shard."""

    def finishing(left: pa.Table, right: pa.Table) -> pa.Table:
        replies = dict(zip(right["shard"].to_pylist(), right["answer"].to_pylist(), strict=True))
        if not replies or not left.num_rows:
            raise RuntimeError("a block of documents changed while the job ran")
        replies = [replies[k] for k in sorted(replies)]
        finished = pa.concat_tables([finish(unpack(rows), replies) for rows in left["rows"]])
        release_memory()
        return finished

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finishing, schema)


def with_fields(schema: StructType, *fields: StructField) -> StructType:
    """The schema with fields added; one of the same name is replaced in its place."""
    new = {f.name: f for f in fields}
    kept = [new.pop(f.name, f) for f in schema.fields]
    return StructType([*kept, *new.values()])


def with_arrays(table: pa.Table, schema: StructType, **arrays: pa.Array) -> pa.Table:
    """The table with columns added or replaced, in the order of the schema."""
    return pa.table({f.name: arrays[f.name] if f.name in arrays else table[f.name] for f in schema.fields})
