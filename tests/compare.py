"""Compare a Spark result with rows from DuckDB, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v.__class__.__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, tol: float = 1e-9):
    """Same multiset of rows, columns matched by name, floats within ``tol``."""
    cols = spark_df.columns
    duck_cols = [d[0] for d in duck_rel.description]
    assert set(cols) == set(duck_cols), (cols, duck_cols)
    idx = [duck_cols.index(c) for c in cols]
    duck_rows = [tuple(_norm(r[i]) for i in idx) for r in duck_rel.fetchall()]
    spark_rows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    spark_rows.sort(key=_key)
    duck_rows.sort(key=_key)
    for s, d in zip(spark_rows, duck_rows):
        assert _close(s, d, tol), (s, d)
