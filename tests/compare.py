"""Row comparison helpers for tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def dict_rows(rows, columns):
    return [tuple(norm(r[c]) for c in columns) for r in rows]


def same_bag(left, right):
    key = lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    return sorted(left, key=key) == sorted(right, key=key)


def diff(left, right, limit=5):
    from collections import Counter

    a, b = Counter(left), Counter(right)
    return list((a - b).items())[:limit], list((b - a).items())[:limit]
