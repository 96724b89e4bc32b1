"""Comparing a Spark result with a DuckDB result as bags of rows.

Doubles compare with a relative tolerance (a mean depends on summation order), NaN equals NaN,
structs compare field by field, and timestamps compare as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

DIGITS = 9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{DIGITS}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same_bag(left, right, label=""):
    a, b = Counter(left), Counter(right)
    if a != b:
        only_left = list((a - b).elements())[:5]
        only_right = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(left)} vs {len(right)} rows; only in Spark: {only_left}; only in SQL: {only_right}"
        )
