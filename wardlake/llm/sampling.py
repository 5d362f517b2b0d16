"""Deterministic hash-based sampling that is stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Return a uniform value in ``[0, 1)`` that depends only on ``columns`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
