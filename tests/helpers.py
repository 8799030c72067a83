"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return (1, "nan") if math.isnan(f) else (1, f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    return (4, str(v))


def _coarse(x):
    kind, v = x
    return (kind, round(v, 2)) if isinstance(v, float) else x


def same_rows(got, expected, tol: float = 1e-6) -> bool:
    """Order-insensitive equality of two row lists, floats compared with a relative tolerance."""
    a = sorted((tuple(_coarse(norm(v)) for v in r), tuple(norm(v) for v in r)) for r in got)
    b = sorted((tuple(_coarse(norm(v)) for v in r), tuple(norm(v) for v in r)) for r in expected)
    if len(a) != len(b):
        return False
    for (_, r1), (_, r2) in zip(a, b):
        for (k1, v1), (k2, v2) in zip(r1, r2):
            if isinstance(v1, float) and isinstance(v2, float):
                if abs(v1 - v2) > tol * max(1.0, abs(v1), abs(v2)):
                    return False
            elif (k1, v1) != (k2, v2):
                return False
    return True
