"""Data-quality checks on the stored tables.

Each check returns rows of ``violations`` and ``passed``. Rules over one table share one
scan (a single aggregate with one ``count_if`` per rule), and every check is a
distributed aggregate: nothing but the final counts reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from ledgerloom.functions.timebuckets import utc_day
from ledgerloom.operators import coverage as cov
from ledgerloom.operators.common import latest_per_key, check_rows
from ledgerloom.plans.events import decode_erc20_transfers
from ledgerloom.sources.tables import ChainTables

ADDRESS_RE = r"^0x[0-9a-f]{40}\z"
HASH_RE = r"^0x[0-9a-f]{64}\z"

_D0 = DecimalType(38, 0)

# Declared column names and types of the chain tables, in stored order.
DECLARED_SCHEMAS: dict[str, list[tuple[str, DataType]]] = {
    "block_payloads": [
        ("block_date", DateType()), ("block_number", LongType()), ("block_time", TimestampType()),
        ("updated_time", TimestampType()), ("transactions", StringType()), ("number_tx", IntegerType()),
    ],
    "receipt_payloads": [
        ("block_date", DateType()), ("block_number", LongType()), ("block_time", TimestampType()),
        ("updated_time", TimestampType()), ("block_receipt", StringType()), ("number_tx", IntegerType()),
        ("number_logs", IntegerType()),
    ],
    "chain_blocks": [
        ("block_date", DateType()), ("block_number", LongType()), ("block_time", TimestampType()),
        ("number_tx", IntegerType()), ("number_logs", IntegerType()),
    ],
    "chain_txs": [
        ("block_date", DateType()), ("block_number", LongType()), ("block_time", TimestampType()),
        ("hash", StringType()), ("updated_time", TimestampType()), ("access_list", StringType()),
        ("block_hash", StringType()), ("method_id", StringType()), ("data", StringType()),
        ("from", StringType()), ("gas_limit", _D0), ("gas_price", _D0), ("gas_used", _D0),
        ("index", _D0), ("max_fee_per_gas", _D0), ("max_priority_fee_per_gas", _D0), ("nonce", _D0),
        ("priority_fee_per_gas", _D0), ("success", BooleanType()), ("to", StringType()),
        ("type", StringType()), ("value", DecimalType(38, 18)),
    ],
    "chain_logs": [
        ("block_date", DateType()), ("block_time", TimestampType()), ("block_number", LongType()),
        ("updated_time", TimestampType()), ("block_hash", StringType()), ("contract_address", StringType()),
        ("topic1", StringType()), ("topic2", StringType()), ("topic3", StringType()),
        ("topic4", StringType()), ("data", StringType()), ("tx_hash", StringType()),
        ("index", IntegerType()), ("tx_index", IntegerType()),
    ],
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def structure_report(df: DataFrame, table: str, declared: list[tuple[str, DataType]]) -> DataFrame:
    """Row count, missing and mistyped declared columns, and a verdict for one table."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(n for n, _ in declared if n not in actual)
    wrong = sorted(n for n, t in declared if n in actual and actual[n] != t)
    def as_array(names: list[str]) -> Column:
        return F.array(*[F.lit(n) for n in names]).cast("array<string>")

    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(table).alias("table_name"),
        "row_count",
        as_array(missing).alias("missing_columns"),
        as_array(wrong).alias("wrong_types"),
        ((F.col("row_count") > 0) & F.lit(not missing and not wrong)).alias("passed"),
    )


def check_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Each chain table is non-empty and has its declared columns and types."""
    t = ChainTables(spark, folder)
    return _union([structure_report(t.table(n), n, cols) for n, cols in DECLARED_SCHEMAS.items()])


def repeated_keys(df: DataFrame, keys: list[Column], name: str) -> DataFrame:
    """Number of key values held by more than one row, as one check row."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return counts.agg(F.count_if(F.col("_n") > 1).alias("violations")).select(
        F.lit(name).alias("check"), F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed")
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the extracted tables and the registry."""
    t = ChainTables(spark, folder)
    return _union([
        repeated_keys(t.chain_blocks, [F.col("block_number")], "blocks_unique"),
        repeated_keys(t.chain_txs, [F.col("hash")], "txs_unique"),
        repeated_keys(t.chain_logs, [F.col("tx_hash"), F.col("index")], "logs_unique"),
        repeated_keys(t.token_registry, [F.lower("contract_address")], "registry_unique"),
    ])


REQUIRED_COLUMNS = {
    "chain_logs": ["block_date", "block_number", "block_time", "contract_address", "topic1", "data", "tx_hash", "index"],
    "chain_txs": ["hash", "from", "gas_used", "success", "value"],
    "token_registry": ["name", "symbol", "decimals"],
}


def _null_or_nan(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.simpleString()
    cond = F.col(column).isNull()
    if kind in ("double", "float"):
        cond = cond | F.isnan(column)
    return cond


def per_column_checks(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Count violations of several per-column rules of one table in one scan."""
    long = check_rows(rules, df, name_col="column_name")
    return long.select(F.lit(table).alias("table_name"), "column_name", "violations", "passed")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL (and NaN) counts in each table's required columns."""
    t = ChainTables(spark, folder)
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        df = t.table(table)
        parts.append(per_column_checks(df, table, [(c, _null_or_nan(df, c)) for c in columns]))
    return _union(parts)


FORMAT_RULES = {
    "chain_logs": [("contract_address", ADDRESS_RE), ("tx_hash", HASH_RE), ("block_hash", HASH_RE)],
    "chain_txs": [("from", ADDRESS_RE), ("to", ADDRESS_RE), ("hash", HASH_RE)],
    "token_registry": [("contract_address", ADDRESS_RE)],
    "address_labels": [("address", ADDRESS_RE)],
}


def check_format(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and hashes are lower-case ``0x`` hex of the right length, exactly.

    Patterns end in ``\\z`` so a trailing newline fails (``$`` would accept it).
    """
    t = ChainTables(spark, folder)
    parts = []
    for table, rules in FORMAT_RULES.items():
        df = t.table(table)
        parts.append(per_column_checks(
            df, table, [(c, F.col(c).isNotNull() & ~F.col(c).rlike(p)) for c, p in rules]
        ))
    return _union(parts)


def _one_rule(df: DataFrame, name: str, cond: Column) -> DataFrame:
    return check_rows([(name, cond)], df, name_col="rule")


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level rules: dates against times, gas, negative values, decimals, zero amounts."""
    t = ChainTables(spark, folder)
    txs = check_rows([
        ("txs_date_vs_time", F.col("block_date") != utc_day("block_time")),
        ("gas_used_over_limit", F.col("gas_used") > F.col("gas_limit")),
        ("negative_value", F.col("value") < 0),
    ], t.chain_txs, name_col="rule")
    logs = _one_rule(t.chain_logs, "logs_date_vs_time", F.col("block_date") != utc_day("block_time"))
    registry = _one_rule(t.token_registry, "decimals_over_30", F.col("decimals") > 30)
    zero = _one_rule(decode_erc20_transfers(spark, folder), "zero_value_transfers", F.col("value") == "0")
    return _union([txs, logs, registry, zero])


def coverage_checks(df: DataFrame, commits: DataFrame, table: str) -> DataFrame:
    """Range gaps, rows outside coverage, missing blocks and missing days of one table.

    The table is scanned once: it is reduced to rows per ``(block_number, UTC day,
    committed)`` (a partial aggregation about the size of the block count), and one
    aggregate over that reduction yields the rows outside coverage, the distinct
    committed blocks and the day span. The commit-log side supplies the range gaps and
    the number of covered blocks.
    """
    ranges = commits.where(F.col("table_name") == table).select("from_block", "to_block")
    w = Window.orderBy("from_block", "to_block").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ranges.withColumn("_prior", F.max("to_block").over(w)).agg(
        F.count_if(F.col("from_block") > F.col("_prior") + 1).alias("v")
    ).select(F.lit("range_gaps").alias("check"), F.col("v").cast("long").alias("v"))
    covered = cov.covered_block_count(commits, table).select(
        F.lit("missing_blocks").alias("check"), F.col("blocks").cast("long").alias("v"))

    keyed = df.select("block_number", utc_day("block_time").alias("_d"))
    per_block = cov.committed_flag(keyed, commits, table).groupBy("block_number", "_d", "_in").agg(
        F.count("*").alias("_n"))
    stats = per_block.agg(
        F.coalesce(F.sum(F.when(~F.col("_in"), F.col("_n"))), F.lit(0)).alias("outside"),
        F.count_distinct(F.when(F.col("_in"), F.col("block_number"))).alias("present"),
        F.coalesce(F.datediff(F.max("_d"), F.min("_d")) + 1 - F.count_distinct("_d"), F.lit(0)).alias("gaps"),
    )
    rows = stats.selectExpr(
        "stack(3, 'rows_outside', CAST(outside AS BIGINT), 'missing_blocks', -CAST(present AS BIGINT), "
        "'missing_days', CAST(gaps AS BIGINT)) AS (check, v)"
    )
    totals = _union([gaps, covered, rows]).groupBy("check").agg(F.sum("v").alias("v"))
    return totals.select(
        F.lit(table).alias("table_name"), "check", F.col("v").cast("long").alias("violations"),
        (F.col("v") == 0).alias("passed"),
    )


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Data within declared coverage, and coverage without holes in ranges, blocks or days."""
    t = ChainTables(spark, folder)
    commits = t.load_commits
    names = [r[0] for r in commits.select("table_name").distinct().orderBy("table_name").collect()]
    parts = [coverage_checks(t.table(n), commits, n) for n in names if n in DECLARED_SCHEMAS]
    return _union(parts)


def _committed_for_all(df: DataFrame, commits: DataFrame, tables: list[str]) -> DataFrame:
    for name in tables:
        df = cov.filter_committed(df, commits, name)
    return df


def check_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan logs and per-block counts of blocks, transactions and logs agree."""
    t = ChainTables(spark, folder)
    scope = ["chain_blocks", "chain_txs", "chain_logs"]
    blocks = _committed_for_all(t.chain_blocks, t.load_commits, scope).dropDuplicates(["block_number"])
    txs = _committed_for_all(t.chain_txs, t.load_commits, scope).select(
        "block_number", F.lower("hash").alias("hash")).distinct()
    logs = latest_per_key(
        _committed_for_all(t.chain_logs, t.load_commits, scope).select("block_number", F.lower("tx_hash").alias("tx_hash"), "index", "updated_time"),
        ["tx_hash", "index"], [F.col("updated_time").desc()],
    )

    orphans = logs.join(txs, (logs["block_number"] == txs["block_number"]) & (logs["tx_hash"] == txs["hash"]), "left_anti")
    orphan_row = orphans.agg(F.count("*").alias("v")).select(
        F.lit("orphan_logs").alias("check"), F.col("v").cast("long").alias("violations"))

    tx_counts = txs.groupBy("block_number").agg(F.count("*").alias("_tx"))
    log_counts = logs.groupBy("block_number").agg(F.count("*").alias("_logs"))
    per_block = blocks.join(tx_counts, "block_number", "left").join(log_counts, "block_number", "left")
    counts = per_block.agg(
        F.count_if(F.col("number_tx") != F.coalesce("_tx", F.lit(0))).alias("tx_count_mismatch"),
        F.count_if(F.col("number_logs") != F.coalesce("_logs", F.lit(0))).alias("log_count_mismatch"),
    ).selectExpr("stack(2, 'tx_count_mismatch', tx_count_mismatch, 'log_count_mismatch', log_count_mismatch) as (check, violations)")
    out = orphan_row.unionByName(counts.select("check", F.col("violations").cast("long")))
    return out.withColumn("passed", F.col("violations") == 0)


def block_time_mismatches(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows whose ``block_time`` differs (NULL-safe) from a stored time of their block.

    A semi join: each transaction row counts once however many block versions disagree,
    and blocks absent from ``blocks`` are skipped.
    """
    times = blocks.select(F.col("block_number").alias("_b"), F.col("block_time").alias("_bt")).distinct()
    return txs.join(
        times,
        (txs["block_number"] == times["_b"]) & ~txs["block_time"].eqNullSafe(times["_bt"]),
        "left_semi",
    )


def check_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Copied columns equal their source; scaled amounts match their definition."""
    from ledgerloom.plans.tokens import token_transfers_with_raw

    t = ChainTables(spark, folder)
    txs = t.chain_txs
    time_mismatch = block_time_mismatches(txs, t.chain_blocks).agg(F.count("*").alias("v")).select(
        F.lit("block_time_mismatch").alias("check"), F.col("v").cast("long").alias("violations"))

    tx_hashes = txs.select(F.col("block_number").alias("_b"), F.col("block_hash").alias("_h")).distinct()
    logs = t.chain_logs
    bad_logs = logs.join(
        tx_hashes,
        (logs["block_number"] == tx_hashes["_b"]) & ~logs["block_hash"].eqNullSafe(tx_hashes["_h"]),
        "left_semi",
    )
    hash_mismatch = bad_logs.agg(F.count("*").alias("v")).select(
        F.lit("block_hash_mismatch").alias("check"), F.col("v").cast("long").alias("violations"))

    tt = token_transfers_with_raw(spark, folder).where(F.col("decimals").isNotNull())
    exact = exact_scaled_double(F.col("raw_value"), F.col("decimals"))
    off = ~F.col("value").eqNullSafe(exact) & (
        F.col("value").isNull() | exact.isNull()
        | (F.abs(F.col("value") - exact) > F.lit(1e-6) * F.abs(exact))
    )
    scaled = tt.agg(F.count_if(off).alias("v")).select(
        F.lit("scaled_value_mismatch").alias("check"), F.col("v").cast("long").alias("violations"))
    return _union([time_mismatch, hash_mismatch, scaled]).withColumn("passed", F.col("violations") == 0)


def exact_scaled_double(raw_text: Column, decimals: Column) -> Column:
    """The double nearest raw / 10^decimals, by placing the decimal point in the digits.

    Negative ``decimals`` append zeros instead.
    """
    d = F.greatest(decimals, F.lit(0))
    digits = F.lpad(raw_text, F.greatest(F.length(raw_text), d + 1), "0")
    whole = F.substr(digits, F.lit(1), F.length(digits) - d)
    frac = F.substr(digits, F.length(digits) - d + 1, d)
    placed = F.when(decimals < 0, F.concat(raw_text, F.repeat(F.lit("0"), -decimals))).otherwise(
        F.concat(whole, F.lit("."), F.when(d > 0, frac).otherwise(F.lit("0")))
    )
    return placed.cast("double")


def check_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Raw blocks, transactions and receipts are valid JSON with their required keys."""
    from ledgerloom.operators import extract as ex

    t = ChainTables(spark, folder)
    blocks = ex.block_payload_facts(t.block_payloads).agg(
        F.count_if(~F.col("_valid")).alias("blocks_invalid_json"),
        F.count_if(F.col("_valid") & F.col("_missing_block_key")).alias("block_missing_keys"),
        F.count_if(F.col("_valid") & (F.col("_tx_count") != F.col("number_tx"))).alias("block_count_mismatch"),
        F.sum("_tx_missing").alias("tx_missing_keys"),
    )
    receipts = ex.receipt_payload_facts(t.receipt_payloads).agg(
        F.count_if(~F.col("_valid")).alias("receipts_invalid_json"), F.sum("_receipt_missing").alias("receipt_missing_keys")
    )  # one aggregate for each table, so each payload is parsed once
    found = [
        df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("check"), F.coalesce(c, F.lit(0)).cast("long").alias("violations")) for c in df.columns))).alias("r"))
        for df in (blocks, receipts)
    ]
    return found[0].union(found[1]).select("r.*", (F.col("r.violations") == 0).alias("passed"))
