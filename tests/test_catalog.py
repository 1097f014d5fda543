"""Lineage through all steps, the catch-up plan, and the catalog's facts and pages."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerloom.plans import catalog
from ledgerloom.plans.maintenance import STORED_TABLES
from ledgerloom.sources.tables import ChainTables, Slice, table_path


def edges(spark, *pairs):
    return spark.createDataFrame([tuple(p.split()) for p in pairs], "upstream string, downstream string")


def test_catch_up_plan(spark):
    model = edges(spark, "a b", "b c", "a c", "c d", "x d", "a b")
    stored = spark.createDataFrame([("a",), ("b",), ("c",)], "table_name string")
    commits = spark.createDataFrame([("a", 0, 50), ("a", 60, 90), ("b", 0, 70), ("d", 0, 95)], "table_name string, from_block long, to_block long")
    got = {r.table_name: tuple(r)[1:] for r in catalog.catch_up(model, stored, commits).collect()}
    assert got == {
        "a": ([], [], 0, 90, None, None), "x": ([], [], 0, None, None, None), "b": (["a"], [], 1, 70, 90, 20),
        "c": (["a", "b"], [], 2, None, 70, None), "d": (["a", "b", "c", "x"], ["x"], 3, 95, 70, 0),
    }
    missing = sorted(tuple(r) for r in catalog.missing_edges(model, stored).collect())
    assert missing == [("c", "d", "d"), ("x", "d", "d"), ("x", "d", "x")]


@pytest.mark.parametrize("pairs", [["a b", "b c", "c b"], ["a a"]])
def test_a_cycle_names_its_tables(spark, pairs):
    with pytest.raises(ValueError, match="cycle: (b <- c <- b|c <- b <- c|a <- a)$"):
        catalog.ancestors(edges(spark, *pairs))


def test_catalog(spark, sf0001, tmp_path):
    got = {r.table_name: r for r in catalog.build_table_catalog(spark, sf0001, f"{tmp_path}/pages").collect()}
    assert sorted(got) == sorted(STORED_TABLES)
    for name, r in got.items():
        df = ChainTables(spark, sf0001).table(name)
        assert (r.row_count, r.file_count, r.size_bytes) == (df.count(), 1, os.path.getsize(table_path(sf0001, name)))
        assert r.schema == [" ".join(c) for c in df.dtypes]
        assert r.example.keys() == set(df.columns) and max(map(len, r.example.values())) <= 80
    assert got["token_registry"].from_block is None
    pages = {p.parent.name: p.read_text() for p in Path(tmp_path, "pages").glob("page=*/part-*.txt")}
    assert len(pages) == len(STORED_TABLES) + 1
    assert "Upstreams: block_payloads, receipt_payloads" in pages["page=chain_txs"]
    assert "* chain_logs <- receipt_payloads" in pages["page=lineage"]


def test_an_empty_table_has_its_row(spark, tmp_path):
    spark.createDataFrame([], "a int, b string").write.parquet(table_path(str(tmp_path), "t"))
    r = catalog.table_facts(spark, Slice(str(tmp_path)), "t").first()
    assert (r.row_count, r.example, r.schema) == (0, {}, ["a int", "b string"])
