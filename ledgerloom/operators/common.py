"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column],
) -> DataFrame:
    """One row per key: the first by ``order`` (give descending columns for "latest").

    One hash shuffle on the key and a sort within partitions; keys of chain tables are
    nearly unique, so no partition is hot.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def check_rows(rows: Sequence[tuple[str, Column]], frame: DataFrame, name_col: str = "check") -> DataFrame:
    """Evaluate several ``count_if`` rules in one scan of ``frame``.

    Returns one row per rule with ``violations`` and ``passed``.
    """
    aggs = [F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(rows)]
    wide = frame.agg(*aggs)
    stack = ", ".join(f"'{name}', _c{i}" for i, (name, _) in enumerate(rows))
    long = wide.selectExpr(f"stack({len(rows)}, {stack}) as (`{name_col}`, violations)")
    return long.select(
        F.col(name_col), F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def lower_hex(c: Column | str) -> Column:
    """Hex text in lower case (trimmed of nothing: stored text is kept otherwise)."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def trimmed(c: Column | str) -> Column:
    """Text without white space (of any kind) around it."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
