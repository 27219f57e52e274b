"""Result comparison for tests: multisets of rows with a float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("v", v)


def _key(row):
    # Sort on exact values, rounding floats so near-equal values sort together.
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("f", float(f"{n[1]:.9g}")))
        else:
            out.append(repr(n))
    return tuple(str(x) for x in out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return _close(float(a), float(b), rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9) -> None:
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def duckdb_rows(data_dir: str, sql: str, tables=("task_usage", "usage_lines", "saved_centroid_lines", "job_events", "lineitem")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
