"""Comparison of a job's result with a reference SQL query run by DuckDB.

Used by the test suite: the SQL states what a job returns in the plainest
form, over the same raw tables registered as views under their names.
"""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import numpy as np
import pandas as pd


def duckdb_result(root: str, sql: str, tables: list[str] | None = None) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        name = path.name[: -len(".parquet")]
        if tables is None or name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.isoformat())
    if hasattr(v, "isoformat"):
        return ("t", pd.Timestamp(v).isoformat())
    if isinstance(v, (bool, np.bool_)):
        return ("b", bool(v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    return ("s", str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                   limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        common = [c for c in actual.columns if c in expected.columns]
    else:
        common = list(actual.columns)
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a = sorted(_rows(actual, common), key=_key)
    e = sorted(_rows(expected, common), key=_key)
    bad = 0
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            bad += 1
            if bad <= limit:
                problems.append(f"row differs:\n  got      {ra}\n  expected {re_}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
