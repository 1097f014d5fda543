"""Odd input that must not stop a job, and upkeep that must not lose rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import hexcodec as hx
from ledgerloom.plans.maintenance import compact
from ledgerloom.plans.rollups import label_dimension
from ledgerloom.plans.warehouse import Warehouse


@pytest.mark.parametrize("offset", [32, 4096, 2**30, 2**31, 2**40, 2**59, 2**255])
def test_abi_strings_with_any_offset(spark, offset):
    data = f"{offset:064x}{2:064x}" + b"ok".hex().ljust(64, "0")
    row = spark.createDataFrame([(data,)], "data string").select(
        hx.abi_string(F.col("data"), F.substring("data", 1, 64)).alias("text")
    ).first()
    assert row.text == ("ok" if offset == 32 else None)


@pytest.mark.parametrize("length", [3, 2**31, 2**59])
def test_abi_strings_with_any_length(spark, length):
    data = f"{32:064x}{length:064x}" + b"abc".hex()
    row = spark.createDataFrame([(data,)], "data string").select(
        hx.abi_string(F.col("data"), F.substring("data", 1, 64)).alias("text")
    ).first()
    assert row.text == ("abc" if length == 3 else None)


def test_labels_lose_all_white_space_around_them(spark):
    address = "0x" + "a" * 40  # made up
    rows = spark.createDataFrame(
        [("Fund", f"\t{address}\n", " F ", True, True, False)],
        "issuer string, address string, etf_ticker string, track_inflow boolean, track_outflow boolean, inverse_values boolean",
    )
    row = label_dimension(rows).first()
    assert (row.address, row.etf_ticker) == (address, "F")


@pytest.mark.parametrize(("dates", "limit"), [(3, 6), (8, 4)])
def test_compaction_keeps_rows_and_needs_few_files(spark, dates, limit):
    wh = Warehouse.create(spark)
    rows = spark.range(400).select(
        F.col("id").alias("block_number"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % dates).cast("int")).alias("block_date")
    )
    wh.append("t", rows.repartition(8), partition_by=("block_date",))
    before = sorted(wh.read("t").collect())
    assert compact(wh, "t", max_files=limit, target_rows_per_file=10)
    assert sorted(wh.read("t").collect()) == before
    assert wh.file_count("t") <= max(limit, dates)


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_a_failed_overwrite_keeps_the_old_rows(spark, partition_by):
    wh = Warehouse.create(spark)
    day = F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 3).cast("int"))
    rows = spark.range(10).select("id", F.when(F.col("id") != 9, day).alias("day"))
    wh.append("t", rows, partition_by)
    before = wh.read("t").count()
    with pytest.raises(Exception, match="stopped midway"):
        wh.overwrite("t", rows.withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped midway")))))
    assert wh.read("t").count() == before == 10
    wh.overwrite("t", rows.where("id = 1"))
    wh.append("t", rows.where("id = 2"), partition_by)
    assert sorted(r.id for r in wh.read("t").collect()) == [1, 2]
