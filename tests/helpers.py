"""Comparison of Spark results with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tickets", "ticket_updates", "export_files")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return ("f", float(v))
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, int):
        return math.isclose(a[1], b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, tuple) and b and b[0] == "f" and isinstance(a, int):
        return math.isclose(a, b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if isinstance(v, tuple) and v and v[0] == "f"
                                              else repr(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, cols, rel=1e-9, abs_tol=1e-9, rounded_tol=None):
    """Order-insensitive comparison with a float tolerance."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    # Floats may differ in the last bits, which can reorder a sort on their repr:
    # match greedily instead of pairwise when a pairwise pass fails.
    unmatched = list(right)
    for row in left:
        for i, cand in enumerate(unmatched):
            if all(_close(a, b, rel, rounded_tol or abs_tol) for a, b in zip(row, cand)):
                unmatched.pop(i)
                break
        else:
            raise AssertionError(f"row {row} has no match among {unmatched[:5]} (columns {cols})")
