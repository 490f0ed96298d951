"""Compare a Spark result with rows from DuckDB, order-insensitively, floats to 1e-9."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rounded(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return tuple(_rounded(v) for v in x)
    return x


def _same(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(got, want) -> str | None:
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: repr(_rounded(r)))
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=lambda r: repr(_rounded(r)))
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        if not _same(g, w):
            return f"got {g}, expected {w}"
    return None
