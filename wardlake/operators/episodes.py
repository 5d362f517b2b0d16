"""Sessionization of time series points into episodes: runs of rows that are close in time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column
from wardlake.functions.times import to_calendar_date
from wardlake.operators.series import Series

START, END = "start_time", "end_time"

# Maps each column to the aggregate function that merges its values: sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]


def find_episodes(
    points_df: DataFrame,
    series: Series,
    condition: Column,
    max_gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Find maximal runs of points that satisfy ``condition`` and are at most ``max_gap`` apart.

    ``points_df`` must have one row per key and time. A point that fails the condition ends a run.
    Runs are computed per day; only each day's first and last runs are then merged across days.
    """
    keys = quote_identifiers(series.keys)
    time_col = column(series.time)
    segments_df = points_df.select(
        *keys,
        to_calendar_date(time_col).alias("_day"),
        condition.eqNullSafe(True).alias("_met"),
        time_col.alias(START),
        time_col.alias(END),
        *measures,
    )

    def continues_run(window: WindowSpec) -> Column:
        within_gap = F.col(START) <= F.lag(END).over(window) + max_gap
        return within_gap & (F.col("_met") == F.lag("_met").over(window))

    daily_window = Window.partitionBy(*keys, "_day").orderBy(START)
    flagged_df = segments_df.withColumns(
        {
            "_first": F.lag(START).over(daily_window).isNull(),
            "_last": F.lead(START).over(daily_window).isNull(),
        }
    )
    daily_df = _merge_consecutive_runs(
        flagged_df,
        daily_window,
        continues_run(daily_window),
        [*keys, "_day", "_met"],
        {**measures, "_first": F.max, "_last": F.max},
    )

    # Runs between a day's first and last are already complete, so they stay partitioned by day.
    is_boundary = F.col("_first") | F.col("_last")
    daily_df = daily_df.where(is_boundary | F.col("_met")).withColumn(
        "_day", F.when(~is_boundary, F.col("_day"))
    )
    cross_day_window = Window.partitionBy(*keys, "_day").orderBy(START)
    runs_df = _merge_consecutive_runs(
        daily_df,
        cross_day_window,
        F.col("_first") & continues_run(cross_day_window),
        [*keys, "_day", "_met"],
        measures,
    )
    return runs_df.where("_met").select(*keys, START, END, *measures)


def merge_episodes(
    episodes_df: DataFrame, keys: Sequence[str], max_gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge episodes that overlap or are at most ``max_gap`` apart.

    A single task processes all episodes of a key, so aggregate points into time windows first.
    """
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(START, END)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.col(START) <= max_previous_end + max_gap
    return _merge_consecutive_runs(
        episodes_df, window, continues_run, quote_identifiers(keys), measures
    )


def _merge_consecutive_runs(
    segments_df: DataFrame,
    window: WindowSpec,
    continues_run: Column,
    keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Merge each segment with the previous one where ``continues_run`` is true."""
    return (
        segments_df.withColumn("_opens", ~continues_run.eqNullSafe(True))
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("_run")
    )
