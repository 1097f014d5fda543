"""Every data-quality check catches a defect planted into a copy of the smallest tables."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import quality


def violations(df, key_cols, key) -> int:
    cond = F.lit(True)
    for c, v in zip(key_cols, key):
        cond = cond & (F.col(c) == v)
    return df.where(cond).first()["violations"]


@pytest.fixture()
def planted(spark, sf0001, tmp_path) -> tuple[str, str]:
    """A copy of the smallest folder plus one with defects planted into its tables."""
    clean = tmp_path / "clean"
    dirty = tmp_path / "dirty"
    clean.mkdir()
    for p in Path(sf0001).glob("*.parquet"):
        shutil.copy(p, clean / p.name)
    dirty.mkdir()
    for p in clean.glob("*.parquet"):
        shutil.copy(p, dirty / p.name)

    def rewrite(name, transform):
        df = transform(spark.read.parquet(str(clean / f"{name}.parquet")))
        target = dirty / f"{name}.parquet"
        target.unlink()
        df.write.parquet(str(target))

    # Made-up defects: a repeated transaction, an address with a trailing newline, a
    # negative value, a wrong date, a NULL hash and an unparsable payload.
    def txs(df):
        one = df.limit(1)
        odd = df.limit(1).withColumn("from", F.concat(F.col("from"), F.lit("\n"))).withColumn(
            "hash", F.concat(F.lit("0x"), F.repeat(F.lit("ab"), 32)))
        negative = df.limit(1).withColumn("value", F.lit(-1).cast("decimal(38,18)")).withColumn(
            "hash", F.concat(F.lit("0x"), F.repeat(F.lit("cd"), 32)))
        wrong_day = df.limit(1).withColumn("block_date", F.date_add("block_date", 3)).withColumn(
            "hash", F.concat(F.lit("0x"), F.repeat(F.lit("ef"), 32)))
        null_hash = df.limit(1).withColumn("hash", F.lit(None).cast("string"))
        return df.unionByName(one).unionByName(odd).unionByName(negative).unionByName(wrong_day).unionByName(null_hash)

    def payloads(df):
        broken = df.limit(1).withColumn("transactions", F.lit('{"number": "0x1", "hash"')).withColumn(
            "updated_time", F.col("updated_time") + F.expr("INTERVAL 1 SECOND"))
        return df.unionByName(broken)

    rewrite("chain_txs", txs)
    rewrite("block_payloads", payloads)
    return str(clean), str(dirty)


def test_structure_reports_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "block_number int, block_time string")
    row = quality.structure_report(df, "chain_blocks", quality.DECLARED_SCHEMAS["chain_blocks"]).first()
    assert row["missing_columns"] == ["block_date", "number_logs", "number_tx"]
    assert row["wrong_types"] == ["block_number", "block_time"]
    assert row["passed"] is False


def test_exact_scaled_double(spark):
    df = spark.createDataFrame([("2903239163", 6), ("5", 0), ("12", 3), ("1", 40)], "raw string, d int")
    got = [r[0] for r in df.select(quality.exact_scaled_double(F.col("raw"), F.col("d"))).collect()]
    assert got == [2903.239163, 5.0, 0.012, 1e-40]


def test_time_buckets_ignore_session_zone(spark):
    from ledgerloom.functions.timebuckets import utc_day, utc_hour

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2025-09-01 23:30:00 UTC' AS t")
        day, hour = df.select(utc_day("t"), F.unix_seconds(utc_hour("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2025, 9, 1)
    assert hour == int(dt.datetime(2025, 9, 1, 23, tzinfo=dt.timezone.utc).timestamp())


def test_block_time_mismatch_counts_each_transaction_once(spark):
    t0 = dt.datetime(2025, 9, 1, 0, 0)
    t1 = dt.datetime(2025, 9, 1, 0, 1)
    # Block 1 is stored twice with different times; block 3 is absent from the blocks.
    blocks = spark.createDataFrame(
        [(1, t0), (1, t1), (2, t0), (2, t0), (4, None)], "block_number bigint, block_time timestamp")
    txs = spark.createDataFrame(
        [(1, t0, "a"), (1, t0, "a"), (2, t1, "b"), (2, t0, "c"), (3, t1, "d"), (4, None, "e"), (4, t0, "f")],
        "block_number bigint, block_time timestamp, hash string")
    got = sorted(r.hash for r in quality.block_time_mismatches(txs, blocks).collect())
    # Both copies of "a" disagree with the second version of block 1; "b" and "f" disagree.
    assert got == ["a", "a", "b", "f"]


def _tx(**drop_or_set) -> dict:
    tx = {"hash": "0x01", "nonce": "0x0", "transactionIndex": "0x0", "from": "0x0a", "to": "0x0b",
          "value": "0x0", "gasPrice": "0x1", "gas": "0x5208", "input": "0x", "type": "0x2"}
    for k, v in drop_or_set.items():
        if v is None:
            tx.pop(k)
        else:
            tx[k] = v
    return tx


def test_structure_check_matches_reference_sql_on_altered_table(spark, sf0001, tmp_path):
    from ledgerloom.plans.reference_sql import CHECK_STRUCTURE_SQL
    from tests.rows import duckdb_rows, rows_match, spark_rows

    for p in Path(sf0001).glob("*.parquet"):
        copy = shutil.copytree if p.is_dir() else shutil.copy
        copy(p, tmp_path / p.name)
    blocks = spark.read.parquet(f"{sf0001}/chain_blocks.parquet")
    altered = blocks.withColumn("block_number", F.col("block_number").cast("int")).drop("number_logs").withColumn(
        "extra", F.lit(1))
    target = tmp_path / "chain_blocks.parquet"
    (shutil.rmtree if target.is_dir() else Path.unlink)(target)
    altered.write.parquet(str(target))

    columns, expected = duckdb_rows(str(tmp_path), CHECK_STRUCTURE_SQL)
    got = quality.check_structure(spark, str(tmp_path))
    assert rows_match(spark_rows(got, columns), expected) is None
    row = got.where(F.col("table_name") == "chain_blocks").first()
    assert (row.missing_columns, row.wrong_types, row.passed) == (["number_logs"], ["block_number"], False)
