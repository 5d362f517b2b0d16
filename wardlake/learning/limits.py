"""Data-driven plausibility limits, computed by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.numbers import is_finite
from wardlake.plans.readings import read_measurement_events
from wardlake.session import store
from wardlake.sources.hospital import Sources

SIGMAS, SLACK, MAX_PASSES = 4.0, 1e-9, 20


def iterative_sigma_clip(
    values_df: DataFrame, keys: Sequence[str], max_passes: int = MAX_PASSES
) -> DataFrame:
    """Iteratively drop each ``value`` more than four standard deviations from its key's mean.

    Iteration stops for a key when a pass drops nothing, or after ``max_passes``. The result has
    ``n_total``, ``n_kept``, ``rounds`` (the number of passes that dropped values), and the minimum
    and maximum retained values. Keys must not be null.

    Events are pre-aggregated to counts per value. Retained values always form a contiguous range,
    so the state between passes is one row per key, and each pass is a single aggregation. Sums are
    centred on the approximate median, so a huge outlier causes no precision loss once dropped.
    """
    keys = list(keys)
    value = F.col("value")
    weight = F.col("weight")
    counts_df = store(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    )
    offset = value - F.col("centre")
    mean_offset = F.sum(offset * weight) / F.sum(weight)
    sum_squares = F.sum(offset * offset * weight) - mean_offset * mean_offset * F.sum(
        weight
    )
    retained_stats = (
        F.sum(weight).alias("n_kept"),
        F.min(value).alias("min_kept"),
        F.max(value).alias("max_kept"),
        (F.col("centre") + mean_offset).alias("mean"),
        F.greatest(sum_squares, F.lit(0.0)).alias("squares"),
    )
    approx_median = F.expr("percentile_approx(value, 0.5, 100) AS centre")
    baseline_df = values_df.groupBy(keys).agg(
        F.count("*").alias("n_total"), approx_median
    )
    grouped_counts = counts_df.join(baseline_df, keys).groupBy(baseline_df.columns)
    state_df = store(grouped_counts.agg(F.lit(0).alias("rounds"), *retained_stats))
    for pass_index in range(max_passes):
        active_df = state_df.where(F.col("rounds") == pass_index)
        if active_df.isEmpty():
            break
        in_range = value.between(F.col("min_kept"), F.col("max_kept"))
        any_dropped = F.sum(weight) < F.max("n_kept")
        clipped_df = (
            counts_df.join(active_df, keys)
            .where(
                in_range
                & _is_within_clip_bounds(
                    value, F.col("mean"), F.col("squares"), F.col("n_kept")
                )
            )
            .groupBy(baseline_df.columns)
            .agg(
                (any_dropped.cast("int") + pass_index).alias("rounds"), *retained_stats
            )
        )
        state_df = store(
            state_df.where(F.col("rounds") < pass_index)
            .unionByName(clipped_df)
            .hint("rebalance")
        )
    return state_df.select(*keys, "n_total", "n_kept", "rounds", "min_kept", "max_kept")


def iterative_clipped_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate plausibility limits for each bedside and laboratory item from its charted values."""
    events_df = read_measurement_events(Sources(spark, source_dir)).where(
        is_finite("valuenum")
    )
    values_df = events_df.withColumn("value", F.col("valuenum"))
    return iterative_sigma_clip(values_df, ["source_table", "itemid"])


def _is_within_clip_bounds(
    value: Column, mean: Column, sum_squares: Column, n: Column
) -> Column:
    """Check that ``value`` is within ``SIGMAS`` sample standard deviations; true if ``n < 2``."""
    return (n < 2) | (
        F.abs(value - mean) <= SIGMAS * F.sqrt(F.try_divide(sum_squares, n - 1)) + SLACK
    )
