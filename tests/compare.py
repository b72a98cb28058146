"""Order-insensitive comparison of Spark rows with brute-force tuples."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(actual_rows, expected_rows, label=""):
    a, e = as_multiset(actual_rows), as_multiset(expected_rows)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\n"
                             f"  unexpected: {extra}\n  missing: {missing}")
