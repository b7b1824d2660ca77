"""Helpers to compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def normalise(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits=6, show=5):
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return only_a[:show], only_b[:show], len(only_a), len(only_b)
