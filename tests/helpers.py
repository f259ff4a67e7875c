"""Shared helpers for tests: canonical rows and multiset comparison."""

import collections
import datetime
import decimal


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_multiset(a, b):
    return collections.Counter(a) == collections.Counter(b)


def diff(a, b, n=3):
    ca, cb = collections.Counter(a), collections.Counter(b)
    return list((ca - cb).items())[:n], list((cb - ca).items())[:n]
