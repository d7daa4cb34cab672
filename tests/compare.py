"""Compare a Spark result with rows from DuckDB, as multisets, floats within tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = ("review_lines", "documents", "reviews", "businesses", "reviewers", "review_updates")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(v):
    """Sort key that puts floats on a coarse grid so near-equal rows line up."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        x = v[1]
        return (1, round(x, 4) if x is not None and math.isfinite(x) else 0)
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, "")
    return (3, str(v))


def _close(a, b, rel, abs_):
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f":
        if not (isinstance(b, tuple) and len(b) == 2 and b[0] == "f"):
            return False
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _as_float(v):
    return ("f", float(v)) if isinstance(v, int) and not isinstance(v, bool) else v


def assert_same_rows(spark_rows, expected_rows, rel=1e-9, abs_=1e-6, float_cols=()):
    got = [tuple(_norm(x) for x in r) for r in spark_rows]
    exp = [tuple(_norm(x) for x in r) for r in expected_rows]
    if float_cols:
        got = [tuple(_as_float(x) if i in float_cols else x for i, x in enumerate(r)) for r in got]
        exp = [tuple(_as_float(x) if i in float_cols else x for i, x in enumerate(r)) for r in exp]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
