"""Missing value imputation for wide time series. Observed values are never modified."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.columns import (
    null_safe_equal,
    quote_identifiers,
    column,
    quoted,
)
from wardlake.operators.reshape import aggregate, pivot
from wardlake.operators.series import Series, carry, carry_as_of
from wardlake.operators.statistics import Distribution, column_means, column_medians

METHODS = ("locf", "nocb", "last", "mean", "median", "zero", "constant")


def impute(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    method: str,
    constant: float = 0.0,
) -> DataFrame:
    """Fill nulls in ``columns`` without adding rows.

    ``locf`` forward-fills and ``nocb`` backward-fills within each series. ``last`` is like
    ``locf`` but also considers other rows with the same timestamp. ``mean`` and ``median`` use the
    whole series, including future values. ``zero`` and ``constant`` use a fixed number.

    Statistics for a series without keys are computed eagerly, so materialize ``df`` first if it
    is expensive to recompute.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown imputation method {method!r}; choose from {', '.join(METHODS)}"
        )
    if not columns:
        return df
    if method in ("locf", "nocb"):
        return carry(df, series, columns, backward=method == "nocb")
    if method == "last":
        return (carry_as_of if series.keys else carry)(df, series, columns)
    if method in ("mean", "median"):
        return _fill_with_statistic(df, series, columns, method)
    return fill_with_constants(
        df, dict.fromkeys(columns, constant if method == "constant" else 0.0)
    )


def fill_with_constants(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill nulls in each column of ``fill_values`` with that column's constant."""
    return df.withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_grid(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    step: timedelta,
    max_age: timedelta,
) -> DataFrame:
    """Expand resampled rows to a regular time grid, forward-filling for at most ``max_age``.

    The grid ends at the last row of each series and omits steps where every column would be null.
    Each row generates only the steps within ``max_age`` of it, so a year between two admissions
    costs no more than a day.
    """
    time_col = column(series.time)
    running_window = series.in_order().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_seen_cols = {name: f"_seen_{i}" for i, name in enumerate(columns)}
    last_step = F.coalesce(F.lead(time_col).over(series.in_order()) - step, time_col)
    filled_df = df.select(
        *quote_identifiers(series.keys),
        F.sequence(time_col, F.least(last_step, time_col + max_age), F.lit(step)).alias(
            "_steps"
        ),
        *(
            F.last(quoted(name), ignorenulls=True).over(running_window).alias(name)
            for name in columns
        ),
        *(
            F.max(F.when(F.isnotnull(quoted(name)), time_col))
            .over(running_window)
            .alias(last_seen_cols[name])
            for name in columns
        ),
    )
    cutoff_time = time_col - max_age
    return (
        filled_df.withColumn(series.time, F.explode("_steps"))
        .select(
            *quote_identifiers([*series.keys, series.time]),
            *(
                F.when(column(last_seen_cols[name]) >= cutoff_time, column(name)).alias(
                    name
                )
                for name in columns
            ),
        )
        .dropna(how="all", subset=quote_identifiers(columns))
    )


def _fill_with_statistic(
    df: DataFrame, series: Series, columns: Sequence[str], method: str
) -> DataFrame:
    if not series.keys:
        compute_stats = column_means if method == "mean" else column_medians
        return fill_with_constants(df, compute_stats(df, columns))
    if series.windowed:
        series_window = Window.partitionBy(*quote_identifiers(series.keys))
        return df.withColumns(
            {
                name: F.coalesce(
                    quoted(name), aggregate(method, name).over(series_window)
                )
                for name in columns
            }
        )

    # For series of unbounded length, use a distributed aggregation and join the result back.
    fill_values_df = _compute_fill_values(df, series.keys, columns, method).alias(
        "typical"
    )
    joined_df = df.alias("own").join(
        fill_values_df, null_safe_equal("own", "typical", series.keys), "left"
    )
    return joined_df.select(
        *(
            (
                F.coalesce(f"own.{quoted(name)}", f"typical.{quoted(name)}").alias(name)
                if name in columns
                else f"own.{quoted(name)}"
            )
            for name in df.columns
        )
    )


def _compute_fill_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], method: str
) -> DataFrame:
    """Return one row per key with the mean or exact median of each column."""
    if method == "mean":
        return df.groupBy(*quote_identifiers(keys)).agg(
            *(F.avg(quoted(c)).alias(c) for c in columns)
        )
    long_df = df.withColumn("_key", F.struct(*quote_identifiers(keys))).unpivot(
        "_key", quote_identifiers(columns), "_name", "_value"
    )
    medians_df = Distribution(long_df, ["_key", "_name"], "_value").quantiles(
        {"_median": 0.5}
    )
    wide_df = pivot(medians_df, ["_key"], columns, by="_name", value="_median")
    return wide_df.select("_key.*", *quote_identifiers(columns))
