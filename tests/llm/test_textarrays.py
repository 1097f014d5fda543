"""Word spans and hashes: the memory that they take."""

from __future__ import annotations

import re
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import textarrays


def test_memory_of_hashing_does_not_grow_with_the_column(monkeypatch):
    texts = pa.array([f"{n:03d}{'x' * 500} " * 20 for n in range(400)])  # 4 MB in few words
    monkeypatch.setattr(textarrays, "_powers", textarrays._Tables())
    tracemalloc.start()
    words = textarrays.find_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * texts.nbytes
    alone = textarrays.find_words(texts[399:])
    assert (words.hashes[-20:] == alone.hashes).all()


def test_memory_of_hashing_spans_does_not_grow_with_their_number(monkeypatch):
    values = textarrays.mix(np.arange(1, 2_000_001, dtype=np.uint64))
    starts = np.arange(len(values) - 13)
    ends = starts + 13
    monkeypatch.setattr(textarrays, "_powers", textarrays._Tables())
    tracemalloc.start()
    hashes = textarrays.span_hashes(values, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * values.nbytes
    alone = textarrays.span_hashes(values[-500:], starts[:400], ends[:400])
    assert (hashes[-487:-87] == alone).all()


def test_spans_in_any_order_and_empty_ones_have_the_same_hashes(monkeypatch):
    values = textarrays.mix(np.arange(1, 101, dtype=np.uint64))
    starts = np.array([90, 3, 100, 0, 50, 3])
    ends = np.array([100, 3, 100, 100, 60, 9])
    whole = textarrays.span_hashes(values, starts, ends)
    monkeypatch.setattr(textarrays, "_SLICE_SPANS", 1)
    assert (textarrays.span_hashes(values, starts, ends) == whole).all()


def _resident_mb() -> float:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


@pytest.mark.skipif(sys.platform != "linux", reason="memory is given back on Linux only")
def test_a_worker_gives_memory_back_after_its_last_batch():
    left = []

    def run(batches):
        parts = [bytearray(b"x" * 50_000) for _ in range(4_000)]  # 200 MB in small parts
        left.append(parts[-1])  # stays at the end of the memory in use
        yield from batches

    before = _resident_mb()
    assert list(textarrays.releasing(run)(iter([1]))) == [1]
    assert _resident_mb() - before < 50
