"""Comparison of a Spark result with expected rows, order-free."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

JSON_COLUMNS = {"payload", "item"}


def _norm(col, v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(None, x) for x in v)
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def as_dicts(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def diff(actual: list[dict], expected: list[dict], key: list[str], columns: list[str] | None = None,
         rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row sets matched on ``key``; empty when they agree."""
    problems = []
    cols = columns or (list(expected[0].keys()) if expected else list(actual[0].keys()) if actual else [])
    cols = [c for c in cols if not c.startswith("_")]

    def index(rows, label):
        out = {}
        for r in rows:
            k = tuple(_norm(c, r.get(c)) for c in key)
            if k in out:
                problems.append(f"{label}: key {k} repeats")
            out[k] = r
        return out

    a, e = index(actual, "actual"), index(expected, "expected")
    for k in e.keys() - a.keys():
        problems.append(f"missing {k}")
    for k in a.keys() - e.keys():
        problems.append(f"unexpected {k}")
    for k in a.keys() & e.keys():
        for c in cols:
            va, ve = _norm(c, a[k].get(c)), _norm(c, e[k].get(c))
            if isinstance(va, tuple) and isinstance(ve, tuple):
                same = len(va) == len(ve) and all(_close(x, y, rel) for x, y in zip(va, ve))
            else:
                same = _close(va, ve, rel)
            if not same:
                problems.append(f"{k} {c}: {str(va)[:80]!r} != {str(ve)[:80]!r}")
    return problems[:limit] + ([f"... {len(problems) - limit} more"] if len(problems) > limit else [])
