"""Point-in-interval matching without range joins.

A range join produces one row per interval and point of a key, which is quadratic for a patient
with a large share of both. These operators run in near-linear time regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column
from wardlake.functions.times import timestamp_ntz_literal, window_start
from wardlake.operators.frames import union_all
from wardlake.operators.series import Series, carry, add_row_numbers
from wardlake.session import materialize

_BEFORE_POINTS, _POINT, _AFTER_POINTS = -1, 0, 1
_MAX_TIMESTAMP = "+200000-01-01"


def aggregate_spans(
    spans_df: DataFrame,
    points_df: DataFrame,
    series: Series,
    measures: Mapping[str, Callable[[str], Column]],
    *,
    start: Column,
    length: timedelta,
    include_start: Column | bool = True,
    include_end: Column | bool = False,
) -> DataFrame:
    """Aggregate the points within each distinct span from ``start`` to ``start + length``.

    ``points_df`` must have one row per key and time of ``series``. ``measures`` maps its columns to
    aggregate functions that can also merge their own partial results: sum, min or max. The result
    is null for a span with no points.

    Time is bucketed into blocks of size ``length``. Each span then consists of a suffix of one
    block and a prefix of the next, and both are running aggregates within a single block.
    """
    keys = quote_identifiers(series.keys)
    time_col = column(series.time)
    bucketed_spans_df = spans_df.select(
        *keys,
        F.struct("*").alias("_span"),
        start.alias("_start"),
        window_start(start, length).alias("_first_block"),
        F.when(F.lit(include_start), _BEFORE_POINTS)
        .otherwise(_AFTER_POINTS)
        .alias("_opens"),
        F.when(F.lit(include_end), _AFTER_POINTS)
        .otherwise(_BEFORE_POINTS)
        .alias("_closes"),
    )

    def build_endpoint(
        offset: timedelta, tiebreaker_col: str, is_start: bool
    ) -> Column:
        return F.struct(
            (F.col("_first_block") + offset).alias("_block"),
            (F.col("_start") + offset).alias("_time"),
            F.col(tiebreaker_col).alias("_tie"),
            F.lit(is_start).alias("_is_start"),
        )

    endpoints = F.array(
        build_endpoint(timedelta(0), "_opens", True),
        build_endpoint(length, "_closes", False),
    )
    endpoints_df = bucketed_spans_df.select(*keys, "_span", F.inline(endpoints))
    bucketed_points_df = points_df.select(
        *keys,
        window_start(time_col, length).alias("_block"),
        time_col.alias("_time"),
        F.lit(_POINT).alias("_tie"),
        *measures,
    )

    window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = window.orderBy("_time", "_tie")
    suffix_window = window.orderBy(F.desc("_time"), F.desc("_tie"))
    partial_aggs_df = union_all([endpoints_df, bucketed_points_df]).select(
        "_span",
        *(
            F.when(F.col("_is_start"), agg_func(name).over(suffix_window))
            .otherwise(agg_func(name).over(prefix_window))
            .alias(name)
            for name, agg_func in measures.items()
        ),
    )
    return (
        partial_aggs_df.where(F.col("_span").isNotNull())
        .groupBy("_span")
        .agg(*(agg_func(name).alias(name) for name, agg_func in measures.items()))
        .select("_span.*", *measures)
    )


def find_covering_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    series: Series,
    *,
    start: str,
    end: str,
    rank: Column,
) -> DataFrame:
    """Find the intervals ``[start, end)`` containing each distinct key and time in ``points_df``.

    Returns the interval count as ``matches`` and the highest ``rank`` as ``best``. ``rank`` must be
    unique among a key's intervals. A null end is unbounded; a null start matches nothing.
    """
    point_cols = quote_identifiers([*series.keys, series.time])
    changes_df = _compute_coverage_changes(intervals_df, series, start, end, rank)
    query_points_df = points_df.select(*point_cols).dropna().distinct()
    timeline_df = materialize(
        union_all(
            [
                changes_df.withColumn("_asked", F.lit(False)),
                query_points_df.withColumn("_asked", F.lit(True)),
            ]
        )
    )
    filled_df = carry(
        timeline_df, Series(series.keys, series.time, ("_asked",)), ["coverage"]
    )
    return filled_df.where("_asked").select(
        *point_cols,
        F.coalesce("coverage.matches", F.lit(0)).alias("matches"),
        "coverage.best",
    )


def _compute_coverage_changes(
    intervals_df: DataFrame, series: Series, start: str, end: str, rank: Column
) -> DataFrame:
    """Compute the ``coverage`` in effect from each interval endpoint onward, per key.

    This uses a segment tree. Endpoints are numbered in time order, making each interval an index
    range. Each range is split into aligned blocks of 1, 2, 4, ... endpoints, at most two of each
    size. Intervals are aggregated per block, and each endpoint is joined to the one block of each
    size that contains it.
    """
    keys = quote_identifiers(series.keys)
    end_time = F.coalesce(column(end), timestamp_ntz_literal(_MAX_TIMESTAMP))
    endpoints_df = intervals_df.where(column(start) < end_time).select(
        *keys,
        rank.alias("best"),
        F.explode(F.array(column(start), end_time)).alias(series.time),
    )
    numbered_df = materialize(
        add_row_numbers(
            endpoints_df, Series(series.keys, series.time, ("best",)), "edge"
        )
    )

    def explode_levels(df: DataFrame, index_col: str) -> DataFrame:
        return df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.length(F.bin(index_col)) - 1))
        )

    ranges_df = numbered_df.groupBy(*keys, "best").agg(
        F.min("edge").alias("a"), F.max("edge").alias("z")
    )
    start_block = F.expr("shiftright(a - 1, level) + 1")
    stop_block = F.expr("shiftright(z, level)")
    unpaired_blocks = F.array(
        F.when(start_block % 2 == 1, start_block),
        F.when(stop_block % 2 == 1, stop_block - 1),
    )
    blocks_df = (
        explode_levels(ranges_df, "z")
        .where(start_block < stop_block)
        .withColumn("block", F.explode(F.array_compact(unpaired_blocks)))
        .groupBy(*keys, "level", "block")
        .agg(F.count("*").alias("matches"), F.max("best").alias("best"))
    )
    last_endpoints_df = numbered_df.groupBy(*keys, column(series.time)).agg(
        F.max("edge").alias("edge")
    )
    coverage = F.struct(F.sum("matches").alias("matches"), F.max("best").alias("best"))
    return (
        explode_levels(last_endpoints_df, "edge")
        .withColumn("block", F.expr("shiftright(edge, level)"))
        .join(blocks_df, [*series.keys, "level", "block"], "left")
        .groupBy(*keys, column(series.time))
        .agg(coverage.alias("coverage"))
    )
