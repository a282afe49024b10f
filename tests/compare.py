"""Row-set comparison between a Spark result and reference SQL rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, float)):
        return float(v) if isinstance(v, float) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(got, want, ordered: bool = False, tol: float = 1e-6):
    got = normalise(got)
    want = normalise(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"width differs at row {i}: {g} vs {w}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, tol), f"row {i} col {j}: {a!r} != {b!r}\n got {g}\nwant {w}"
