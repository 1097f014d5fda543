"""A warehouse of catalog tables plus a commit log of covered block ranges.

Tables are managed catalog tables in one database whose location is a shared folder;
each model writes one table. After a successful write the model appends a row to the
commit log (``_load_commits``: ``table_name, frequent_type, from_block, to_block,
committed_at``). Readers trust only rows inside committed ranges, so a crash between a
write and its commit leaves leftovers that the next run removes before loading.

A rewrite never touches the files it replaces. The new rows go to a folder of their own,
then the table (or each partition) points there in one step, so a crash at any time loses
no row and a reader never meets half a partition.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerloom.operators import coverage as cov
from ledgerloom.session import checkpoint_root

COMMIT_TABLE = "_load_commits"
COMMIT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("frequent_type", StringType(), False),
    StructField("from_block", LongType(), False),
    StructField("to_block", LongType(), False),
    StructField("committed_at", TimestampType(), False),
])

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class Warehouse:
    """Catalog tables of one database, with a commit log of block coverage."""

    def __init__(self, spark: SparkSession, database: str):
        if not _NAME.match(database):
            raise ValueError(f"invalid database name {database!r}")
        self.spark = spark
        self.database = database
        self._made: dict[str, list[str]] = {}  # folders of this run, by table
        self._places: dict[tuple, str] = {}  # where tables and partitions point since
        self._waiting: dict[str, set[str]] = {}
        checkpoint_root(spark)

    @classmethod
    def create(cls, spark: SparkSession, location: str | None = None, name: str | None = None) -> Warehouse:
        """A new warehouse database at ``location`` (default: a fresh folder under the
        session's checkpoint root, which on a cluster is shared storage)."""
        name = name or f"ledgerloom_{uuid.uuid4().hex[:12]}"
        location = location or f"{checkpoint_root(spark)}/{name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        return cls(spark, name)

    # -- names and reads -------------------------------------------------------------

    def qualified(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"invalid table name {table!r}")
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]

    # -- commit log --------------------------------------------------------------------

    def commits(self) -> DataFrame:
        """The commit log (empty when nothing was committed yet)."""
        if self.exists(COMMIT_TABLE):
            return self.read(COMMIT_TABLE)
        return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def commit(self, table: str, lo: int, hi: int, frequent_type: str = "block") -> None:
        """Record that ``table`` now covers ``[lo, hi]`` (call only after its write)."""
        row = self.spark.range(1).select(
            F.lit(table).alias("table_name"),
            F.lit(frequent_type).alias("frequent_type"),
            F.lit(lo).cast("long").alias("from_block"),
            F.lit(hi).cast("long").alias("to_block"),
            F.current_timestamp().alias("committed_at"),
        )
        self.append(COMMIT_TABLE, row, partition_by=())

    def import_commits(self, commits: DataFrame) -> None:
        """Append commit rows recorded elsewhere (when adopting existing tables)."""
        self.append(COMMIT_TABLE, commits.select(*[f.name for f in COMMIT_SCHEMA.fields]), partition_by=())

    def coverage(self, table: str) -> cov.Coverage:
        return cov.coverage(self.commits(), table)

    def set_lower_bound(self, table: str, lo: int) -> None:
        """Raise the covered lower bound of ``table`` to ``lo`` (ranges are clipped)."""
        log = self.commits()
        other = log.where(F.col("table_name") != table)
        mine = log.where((F.col("table_name") == table) & (F.col("to_block") >= lo)).withColumn(
            "from_block", F.greatest(F.col("from_block"), F.lit(lo).cast("long"))
        )
        self.overwrite(COMMIT_TABLE, other.unionByName(mine))

    # -- writes ------------------------------------------------------------------------

    def append(self, table: str, df: DataFrame, partition_by: Sequence[str] = ("block_date",)) -> None:
        """Append rows, creating the table (partitioned by ``partition_by``) on first write."""
        if self.exists(table):
            df.select(*self.columns(table)).write.insertInto(self.qualified(table))
            self.spark.catalog.refreshTable(self.qualified(table))  # rows of a stream come from another session
        else:
            writer = df.write.format("parquet").mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(self.qualified(table))

    def overwrite(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole contents of a table; a write that fails leaves the old rows.

        A table without partitions switches to its new rows in one step, a table with date
        partitions date by date, then dates without new rows are dropped.
        """
        if not self.exists(table):
            self.append(table, df, partition_by)
        elif parts := self.partition_columns(table):
            dates = [r[0] for r in self.read(table).select(*parts).distinct().collect()]
            self.replace_rows(table, df, dates, *parts)
        else:
            path = self._write_aside(table, df)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{path}'")
            self._settle(table, [(table, path)])

    def _write_aside(self, table: str, df: DataFrame, *parts: str) -> str:
        """Write rows in the table's types to a new folder beside it."""
        root = self.spark.catalog.getDatabase(self.database).locationUri
        path = f"{root}/{table}-{uuid.uuid4().hex[:12]}"
        typed = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.read(table).schema]
        df.select(*typed).write.partitionBy(*parts).parquet(path)
        self._made.setdefault(table, []).append(path)
        return path

    def _settle(self, table: str, moved: list[tuple]) -> None:
        """After a switch, remove folders of this run that nothing has pointed to since the one before.

        So readers that began before the last switch still find their files.
        """
        self.spark.catalog.refreshTable(self.qualified(table))
        self._places.update(moved)
        used = set(self._places.values())
        spent = {path for path in self._made.get(table, []) if path not in used}
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in spent & self._waiting.get(table, set()):
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self._made[table].remove(path)
            spent.remove(path)
        self._waiting[table] = spent

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace exactly the partitions that occur in ``df``."""
        self.replace_rows(table, df, (), *self.partition_columns(table))

    @staticmethod
    def _partition(column: str, value: date | int | None) -> str:
        literal = "NULL" if value is None else f"DATE'{value.isoformat()}'" if isinstance(value, date) else str(value)
        return f"PARTITION (`{column}` = {literal})"

    def drop_partitions(self, table: str, column: str, values: Sequence[date]) -> None:
        """Drop partitions (their files go with them: tables are managed)."""
        for v in values:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {self._partition(column, v)}")

    def replace_rows(
        self, table: str, keep: DataFrame, affected_dates: Sequence[date], date_column: str = "block_date"
    ) -> None:
        """Rewrite the affected partitions to hold exactly ``keep`` and drop any affected
        partition that ``keep`` leaves empty."""
        path = self._write_aside(table, keep, date_column)
        written = self.spark.read.schema(self.read(table).schema).parquet(path).select(date_column).distinct()
        moved = []
        for (value,) in written.collect():
            place = f"{path}/{date_column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            part = self._partition(date_column, value)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {part} LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} {part} SET LOCATION '{place}'")
            moved.append(((table, value), path))
        known = {value for (_, value), _ in moved}
        self.drop_partitions(table, date_column, [d for d in affected_dates if d not in known])
        self._settle(table, moved)

    def file_count(self, table: str) -> int:
        return self.read(table).select("_metadata.file_path").distinct().count()

    def adopt(self, table: str, df: DataFrame, partition_by: Sequence[str] = ("block_date",)) -> None:
        """Store existing rows as a warehouse table (a copy, for tables kept elsewhere)."""
        self.append(table, df, partition_by)
