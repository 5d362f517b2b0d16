"""Safe access to columns whose names come from data or from user configuration."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier so that dots, brackets and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as an identifier."""
    return [quoted(name) for name in names]


def column(value: Column | str) -> Column:
    """Return the column named exactly ``value``, or ``value`` itself if it is already a Column."""
    if not isinstance(value, str):
        return value
    # F.expr has less JVM call overhead than F.col, but the SQL parser would expand a ${variable}.
    return F.col(quoted(value)) if "$" in value else F.expr(quoted(value))


def null_safe_equal(left_alias: str, right_alias: str, names: Iterable[str]) -> Column:
    """Build a null-safe equality condition on the columns ``names`` of two aliased DataFrames."""
    conditions = [
        f"{left_alias}.{name} <=> {right_alias}.{name}"
        for name in quote_identifiers(names)
    ]
    return F.expr(" AND ".join(conditions) or "true")


def is_in_ids(name: str, ids: Iterable[int]) -> Column:
    """Check whether column ``name`` is in ``ids``, without the per-value JVM calls of ``isin``."""
    id_list = ", ".join(f"{id_value:d}" for id_value in ids)
    return F.expr(f"{quoted(name)} IN ({id_list})" if id_list else "false")


def first_matching_condition(conditions: Mapping[str, str]) -> Column:
    """Return the name of the first Spark SQL condition that is true, or null if none is."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")


def sum_of(terms: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of ``terms``: 0 if there are none, and null if any is null."""
    return reduce(operator.add, map(column, terms), F.lit(0))
