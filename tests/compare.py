"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["businesses", "users", "reviews", "campaigns", "budget_updates", "ad_requests",
          "auction_candidates", "impressions", "win_notices", "user_preferences", "fm_weights"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((1, float(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, root: str, sql: str, rel: float = 1e-6, key: list[str] | None = None):
    """Same column names, same row count and the same rows, with float tolerance."""
    cols, drows = duck(root, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    srows = [tuple(_norm(v) for v in r) for r in df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    if key:
        idx = [cols.index(k) for k in key]
        srows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        drows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        srows.sort(key=_sort_key)
        drows.sort(key=_sort_key)
    bad = [(s, d) for s, d in zip(srows, drows) if not all(_close(x, y, rel) for x, y in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
