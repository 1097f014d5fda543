"""Reading the stored chain tables.

Every table lives as Parquet under one folder (``<folder>/<name>.parquet``) or as a
catalog table. Reads are lazy, so Catalyst prunes columns and pushes filters into the
scan of whatever a job selects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

CHAIN_TABLES = (
    "block_payloads",
    "receipt_payloads",
    "chain_blocks",
    "chain_txs",
    "chain_logs",
)
ALL_TABLES = CHAIN_TABLES + (
    "token_registry",
    "call_replies",
    "address_labels",
    "load_commits",
    "supply_logs",
    "rpc_exchanges",
)


def table_path(folder: str, name: str) -> str:
    """Location of a stored table inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Slice:
    """A folder of which jobs see a part: ``pick`` filters the tables of blocks and what is in
    them; ``tables`` stand in for stored ones. Goes wherever a folder does."""

    folder: str
    pick: Callable[[DataFrame], DataFrame] | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def whole(self) -> Slice:
        """The same without the filter."""
        return replace(self, pick=None)


class ChainTables:
    """Lazy access to the stored tables of one chain folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str | Slice):
        self.spark = spark
        self.slice = folder if isinstance(folder, Slice) else Slice(folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        df = self.slice.tables.get(name)
        if df is None:
            df = read_table(self.spark, self.slice.folder, name)
        return self.slice.pick(df) if self.slice.pick and name in CHAIN_TABLES else df

    @property
    def whole(self) -> ChainTables:
        """The tables without the filter of a slice."""
        return ChainTables(self.spark, self.slice.whole())


def stream_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A stored table read as a file stream with a fixed schema.

    A table stored as a folder of files streams from that folder; a table stored as a
    single file streams from its parent folder, filtered to that file's name, since file
    streams list folders.
    """
    import os

    from ledgerloom.session import local_path

    path = table_path(folder, name)
    local = local_path(path)
    reader = spark.readStream.schema(schema)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(folder)
    return reader.parquet(path)


LABEL_SCHEMA = (
    "issuer string, address string, etf_ticker string, "
    "track_inflow boolean, track_outflow boolean, inverse_values boolean"
)


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded wallet-label CSV (with header) read with a fixed schema."""
    return spark.read.csv(path, header=True, schema=LABEL_SCHEMA)
