"""Byte-level BPE encoding and decoding with a given rank file.

Pre-tokens repeat a lot, so each distinct one is encoded once for the whole corpus: blocks
of documents send their distinct pre-tokens to shards, get the ids back and put them
together by position. Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from ledgerloom.llm import blocks
from ledgerloom.llm.textarrays import order_of, releasing, slices, span_hashes, text_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"

# How texts are split before merging; white space is that of Unicode.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_STEP = 1 << 18


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_table(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens by id, and where each token's bytes start."""
    pairs = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [pairs.get(i, b"") for i in range(max(pairs) + 1)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
    return np.frombuffer(b"".join(tokens), np.uint8), starts


def rank_file(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


class _PreTokens:
    """The distinct pre-tokens of a block in order of their hash, and the texts as indexes."""

    def __init__(self, texts: pa.Array):
        split = regex.compile(SPLIT).findall
        seen: dict[str, int] = {}
        index, counts = [], []
        for text in texts:
            words = split(text.as_py() or "")
            index.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int32, len(words)))
            counts.append(len(words))
        self.words = pa.array(list(seen), pa.large_string())
        data, offsets = text_bytes(self.words)
        keys = []
        for i, j in slices(offsets, 1 << 20):
            part = data[offsets[i] : offsets[j]].astype(np.uint64) + np.uint64(1)
            keys.append(span_hashes(part, offsets[i:j] - offsets[i], offsets[i + 1 : j + 1] - offsets[i]))
        hashes = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        self.order = order_of(hashes)
        self.keys = hashes[self.order]
        place = np.empty(len(self.order), np.int64)
        place[self.order] = np.arange(len(self.order))
        self.index = place[np.concatenate(index)] if index else np.zeros(0, np.int64)
        self.counts = np.array(counts, dtype=np.int64)


def encode(docs: DataFrame, ranks_path: str | None = None, text_column: str = "text") -> DataFrame:
    """Documents with the token ids of their whole text in ``tokens`` and their number in ``n_tokens``.

    The ids are those of ordinary encoding: no text stands for a special token. A null or
    empty text has no tokens. Other columns stay; those of the two names are replaced.
    """
    with open(ranks_path or rank_file(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary: about a megabyte
    schema = blocks.with_fields(
        docs.schema, StructField("tokens", ArrayType(IntegerType())), StructField("n_tokens", LongType())
    )

    def ask(table: pa.Table, shards: int) -> list[bytes]:
        own = _PreTokens(table[text_column])
        cut = blocks.shard_bounds(own.keys, shards)
        words = own.words.take(pa.array(own.order))
        questions = []
        for i, j in zip(cut[:-1], cut[1:], strict=True):
            data, offsets = text_bytes(words.slice(i, j - i))
            questions.append(blocks.squeeze(data, np.diff(offsets).astype(np.int32)))
        return questions

    def answer(questions: list[bytes]) -> list[bytes]:
        encoding, known, answers = _encoding(ranks.value), {}, []
        for question in questions:
            data, lengths = blocks.expand(question)
            data, ids, ends = data.tobytes(), [], np.cumsum(lengths)
            for start, end in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
                word = data[start:end]
                if word not in known:
                    known[word] = np.array(encoding.encode_ordinary(word.decode()), dtype=np.int32)
                ids.append(known[word])
            sizes = np.array([len(x) for x in ids], dtype=np.int32)
            answers.append(blocks.squeeze(np.concatenate(ids) if ids else np.zeros(0, np.int32), sizes))
        return answers

    def finish(table: pa.Table, answers: list[bytes]) -> pa.Table:
        own = _PreTokens(table[text_column])
        ids, sizes = (np.concatenate(x) for x in zip(*map(blocks.expand, answers), strict=True))
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[own.index], dtype=np.int64)])
        flat = np.empty(ends[-1], dtype=np.int32)
        for i in range(0, len(own.index), _STEP):  # a part at a time, as positions take more room than ids
            part = own.index[i : i + _STEP]
            flat[ends[i] : ends[i + len(part)]] = ids[_gather(starts[part], sizes[part])]
        ends = ends[np.concatenate([[0], np.cumsum(own.counts)])]
        return blocks.with_arrays(
            table, schema, tokens=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())),
            n_tokens=pa.array(np.diff(ends), pa.int64()),
        )

    packed = blocks.pack(docs, text_column)
    return blocks.resolve(packed, blocks.consult(packed, ask, answer), finish, schema)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Rows with the bytes that their ``tokens`` stand for in ``decoded``.

    The bytes of ids cut off inside a letter need not be valid UTF-8, so they stay binary.
    Null tokens give null.
    """
    with open(ranks_path or rank_file(), "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    schema = blocks.with_fields(encoded.schema, StructField("decoded", BinaryType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts = _token_table(ranks.value)
        for batch in batches:
            texts = []
            for row in batch["tokens"]:
                if row.is_valid:
                    ids = row.values.to_numpy(zero_copy_only=False)
                    texts.append(data[_gather(starts[ids], starts[ids + 1] - starts[ids])].tobytes())
                else:
                    texts.append(None)
            table = pa.Table.from_batches([batch])
            yield from blocks.with_arrays(table, schema, decoded=pa.array(texts, pa.binary())).to_batches()

    return encoded.mapInArrow(releasing(run), schema)
