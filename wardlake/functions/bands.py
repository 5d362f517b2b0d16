"""Clinical threshold comparisons with floating-point tolerance.

A mean can fall on either side of a threshold such as 1.2 depending on summation order. Values
are therefore compared as if rounded to nine decimal places. Offsetting the threshold by half a unit
in the ninth decimal place has that effect and avoids a per-row decimal conversion in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.columns import column

DECIMALS = 9
_ROUNDING_TOLERANCE = 0.5 * 10**-DECIMALS

Comparison = Callable[[Column, float], Column]


def below(value: Column | str, threshold: float) -> Column:
    """Check whether ``value`` is less than ``threshold``, to nine decimal places."""
    return column(value) < threshold - _ROUNDING_TOLERANCE


def at_most(value: Column | str, threshold: float) -> Column:
    """Check whether ``value`` is less than or equal to ``threshold``, to nine decimal places."""
    return column(value) <= threshold + _ROUNDING_TOLERANCE


def above(value: Column | str, threshold: float) -> Column:
    """Check whether ``value`` is greater than ``threshold``, to nine decimal places."""
    return column(value) > threshold + _ROUNDING_TOLERANCE


def at_least(value: Column | str, threshold: float) -> Column:
    """Check whether ``value`` is greater than or equal to ``threshold``, to nine decimal places."""
    return column(value) >= threshold - _ROUNDING_TOLERANCE


def is_out_of_range(value: Column | str, low: float, high: float) -> Column:
    """Check whether ``value`` is outside the inclusive range ``[low, high]``."""
    return below(value, low) | above(value, high)


def score_by_thresholds(
    value: Column,
    predicate: Comparison,
    thresholds: Sequence[float],
    scores: Sequence[float],
) -> Column:
    """Return the score of the last listed threshold for which ``value`` satisfies ``predicate``.

    ``scores`` holds a default followed by one score per threshold. The default applies when no
    threshold matches or the value is null. The thresholds need not be sorted.
    """
    score_expr = None
    for threshold, score in reversed(list(zip(thresholds, scores[1:], strict=True))):
        score_expr = (F if score_expr is None else score_expr).when(
            predicate(value, threshold), score
        )
    return F.lit(scores[0]) if score_expr is None else score_expr.otherwise(scores[0])


def risk_category(total: Column | str) -> Column:
    """Map a SOFA total to a risk category: high if at least 10, medium if at least 6, else low."""
    total = column(total)
    return (
        F.when(total >= 10, "High risk")
        .when(total >= 6, "Medium risk")
        .when(total < 6, "Low risk")
    )
