"""Comparing query results as multisets, with DuckDB as an independent engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every stored table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A value in a comparable, engine-independent form."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def as_multiset(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*[f"`{c}`" for c in columns]).collect()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"


def _is_float(v) -> bool:
    return isinstance(v, float) and not isinstance(v, bool)


def _sort_key(row):
    exact = tuple((x is None, "" if _is_float(x) else str(x)) for x in row)
    approx = tuple(float(f"{x:.4g}") if _is_float(x) else 0.0 for x in row)
    return exact, approx


def _raw(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float) and not (math.isnan(x) or math.isinf(x)):
                vals.append(x)
            else:
                vals.append(norm(x))
        out.append(tuple(vals))
    return sorted(out, key=_sort_key)


def rows_match(left, right, rel: float = 1e-9) -> str | None:
    """None when both row lists are equal as multisets (floats within ``rel``), else a diff."""
    a, b = _raw(left), _raw(right)
    if len(a) != len(b):
        return f"{len(a)} rows against {len(b)}\n" + diff(as_multiset(left), as_multiset(right))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if _is_float(u) and _is_float(v):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
