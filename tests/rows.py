"""Helpers for building test data and asserting on small DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

# Daylight saving time starts two hours later in the test session's time zone.
BASE_TIME = datetime(2024, 3, 10)


def at(hours: float) -> datetime:
    """Return ``BASE_TIME`` offset by the given number of hours."""
    return BASE_TIME + timedelta(hours=hours)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))


def values(df: DataFrame, col_name: str, *order_by: str) -> list:
    """Collect one column into a list, sorted by the ``order_by`` columns if given."""
    return [
        row[col_name] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]
