"""What the warehouse holds: lineage through all steps, a catch-up plan, and catalog pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import coverage as cov
from ledgerloom.plans.maintenance import LINEAGE_EDGES, STORED_TABLES, lineage_report
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import new_run_folder
from ledgerloom.sources.tables import ChainTables, Slice, table_path

EXAMPLE_CHARACTERS = 80

_WAYS = """
WITH RECURSIVE ways (table_name, ancestor, way, closed) AS (
    SELECT downstream, upstream, array(downstream, upstream), downstream = upstream FROM {edges}
    UNION ALL
    SELECT w.table_name, e.upstream, array_append(w.way, e.upstream), array_contains(w.way, e.upstream)
    FROM ways w JOIN {edges} e ON e.downstream = w.ancestor WHERE NOT w.closed
)
SELECT * FROM ways"""


def ancestors(edges: DataFrame) -> DataFrame:
    """``table_name, ancestors, depth`` of every table in ``edges`` (``upstream, downstream``).

    The depth is the longest way from a table without upstreams. A cycle raises ValueError
    with its tables.
    """
    edges = edges.where("upstream is not null and downstream is not null").distinct()
    ways = edges.sparkSession.sql(_WAYS, edges=edges)
    if cycle := ways.where("closed").first():
        way = cycle.way[cycle.way.index(cycle.way[-1]):]
        raise ValueError(f"the lineage has a cycle: {' <- '.join(way)}")
    names = edges.select(F.explode(F.array("upstream", "downstream")).alias("table_name")).distinct()
    found = ways.groupBy("table_name").agg(F.array_sort(F.collect_set("ancestor")).alias("ancestors"), F.max(F.size("way") - 1).alias("depth"))
    none = F.array().cast("array<string>")
    return names.join(found, "table_name", "left").select("table_name", F.coalesce("ancestors", none).alias("ancestors"), F.coalesce("depth", F.lit(0)).alias("depth"))


def missing_edges(edges: DataFrame, stored: DataFrame) -> DataFrame:
    """The edges that name a table that isn't stored, with the ``missing`` table."""
    ends = edges.withColumn("missing", F.explode(F.array("upstream", "downstream")))
    return ends.join(stored.select(F.col("table_name").alias("missing")), "missing", "left_anti").select("upstream", "downstream", "missing").distinct()


def catch_up(edges: DataFrame, stored: DataFrame, commits: DataFrame) -> DataFrame:
    """For each table its ancestors, those not stored, its place in the order, and its lag.

    ``behind`` counts the blocks that all its ancestors have and the table doesn't.
    """
    ends = cov.coverage_table(commits).select("table_name", "to_block")
    have = F.array_sort(F.collect_set("table_name"))
    known = stored.agg(have.alias("_stored"))
    plan = ancestors(edges).crossJoin(known)  # one row of table names
    reach = plan.select("table_name", F.explode("ancestors").alias("a")).join(ends.toDF("a", "up_to"), "a").groupBy("table_name").agg(F.min("up_to").alias("reach"))
    return plan.join(ends, "table_name", "left").join(reach, "table_name", "left").select(
        "table_name", "ancestors", F.array_except("ancestors", "_stored").alias("missing"), "depth", "to_block", "reach",
        F.greatest(F.col("reach") - F.col("to_block"), F.when(F.col("reach").isNotNull() & F.col("to_block").isNotNull(), 0)).alias("behind"),
    )


def plan_catch_up(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """The catch-up plan of the chain warehouse; edges to missing tables go to ``missing_edges``."""
    edges = spark.createDataFrame(LINEAGE_EDGES, "upstream string, downstream string")
    stored = spark.createDataFrame([(n,) for n in STORED_TABLES], "table_name string")
    (wh or Warehouse.create(spark)).overwrite("missing_edges", missing_edges(edges, stored))
    return catch_up(edges, stored, ChainTables(spark, folder).load_commits)


def _example(df: DataFrame) -> DataFrame:
    """One stored row as a map of short texts; no entries for an empty table."""
    short = []
    for name in df.columns:
        text = F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("NULL"))
        cut = F.concat(F.left(text, F.lit(EXAMPLE_CHARACTERS - 3)), F.lit("..."))
        short += [F.lit(name), F.when(F.length(text) > EXAMPLE_CHARACTERS, cut).otherwise(text)]
    return df.limit(1).select(F.create_map(*short).alias("example"))


def table_facts(spark: SparkSession, folder: str | Slice, name: str) -> DataFrame:
    """Row count, schema, files and an example row of one stored table.

    Counts and sizes come from file footers and listings; of the data, one row is read.
    """
    t = ChainTables(spark, folder)
    df = t.table(name)
    files = spark.read.format("binaryFile").load(table_path(t.slice.folder, name))
    facts = df.agg(F.count("*").alias("row_count")).crossJoin(
        files.agg(F.count("*").alias("file_count"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"))
    )  # one row each
    schema = F.array(*(F.lit(f"{f.name} {f.dataType.simpleString()}") for f in df.schema))
    return facts.join(_example(df), how="left").select(
        F.lit(name).alias("table_name"), "row_count", schema.alias("schema"), "file_count", "size_bytes",
        F.coalesce("example", F.create_map().cast("map<string,string>")).alias("example"),
    )


def _pages(catalog: DataFrame) -> DataFrame:
    """Catalog pages as Markdown: ``page, value``, one for each table and one for the lineage."""
    listed = lambda c: F.when(F.size(c) > 0, F.array_join(c, ", ")).otherwise("none")
    kinds = F.transform("schema", lambda s: F.split(s, " ", 2))
    rows = F.transform(kinds, lambda k: F.concat(
        F.lit("| "), k[0], F.lit(" | "), k[1], F.lit(" | "), F.coalesce(F.translate(F.element_at("example", k[0]), "|\n\r", "/  "), F.lit("")), F.lit(" |")
    ))
    of_table = F.concat_ws(
        "\n", F.concat(F.lit("# "), "table_name"), F.lit(""),
        F.format_string("%,d rows in %,d files, %,d bytes", "row_count", "file_count", "size_bytes"),
        F.when(F.col("from_block").isNotNull(), F.format_string("Blocks %d to %d", "from_block", "to_block")),
        F.concat(F.lit("Upstreams: "), listed("upstreams")), F.concat(F.lit("Downstreams: "), listed("downstreams")), F.lit(""),
        F.lit("| Column | Type | Example |"), F.lit("|---|---|---|"), F.array_join(rows, "\n"),
    )
    line = F.concat(F.lit("* "), "table_name", F.lit(" <- "), listed("upstreams"))
    lineage = catalog.agg(F.concat(F.lit("# Lineage\n\n"), F.array_join(F.array_sort(F.collect_list(line)), "\n")).alias("value"))
    return catalog.select(F.col("table_name").alias("page"), of_table.alias("value")).unionByName(lineage.withColumn("page", F.lit("lineage")))


def build_table_catalog(spark: SparkSession, folder: str, pages: str | None = None) -> DataFrame:
    """One row for each stored chain table; the pages go to the folder ``pages``, one file each.

    Without a folder they go to a new one under the session's checkpoint root.
    """
    facts = reduce(DataFrame.unionByName, [table_facts(spark, folder, name) for name in STORED_TABLES])
    spans = cov.coverage_table(ChainTables(spark, folder).load_commits)
    edges = lineage_report(spark, folder).select("table_name", "upstreams", "downstreams")
    catalog = facts.join(spans, "table_name", "left").join(edges, "table_name", "left").select(
        "table_name", "row_count", "from_block", "to_block", "upstreams", "downstreams", "schema", "file_count", "size_bytes", "example"
    ).checkpoint(eager=True)
    _pages(catalog).repartition("page").write.partitionBy("page").text(pages or new_run_folder(spark, "catalog"))
    return catalog
