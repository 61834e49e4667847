"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 3)) if isinstance(x, float) else (2, str(x)) for x in row)


def same_rows(spark_rows, duck_rows, tol=1e-6):
    """Compare two row lists as multisets; floats match within ``tol`` (relative or absolute)."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"rows differ: {ra} vs {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return f"rows differ: {ra} vs {rb}"
            elif x != y:
                return f"rows differ: {ra} vs {rb}"
    return None
