"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = as_multiset(actual), as_multiset(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"missing: {[str(m)[:200] for m in missing]}\nextra: {[str(x)[:200] for x in extra]}"
        )
