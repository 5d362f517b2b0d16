"""Numeric parsing and cleaning. The lake's layers store numbers as finite values or null."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.columns import column

# Spark's cast also accepts strings such as '12d', 'NaN' and '0x1p3', so validate the format first.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def parse_decimal(text: Column | str) -> Column:
    """Parse ASCII ``text`` as a finite double, or null if invalid. Whitespace is not trimmed."""
    text = column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII ``text`` as a 64-bit integer, or null if invalid. Whitespace is not trimmed."""
    text = column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def snap_to_zero(value: Column | str, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    value = column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
