"""Ordered operations on time series of any length.

A window partitioned by patient puts all of that patient's rows in one task. That is safe after
resampling: even the busiest monitor feed then has at most 8,760 hourly rows a year. All other
series are split into chunks to avoid skew. Each chunk is aggregated to one summary row, the
summaries are accumulated along the series, and each chunk is then processed independently using
the carryover from the preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column, quoted
from wardlake.functions.times import to_calendar_date, epoch_seconds
from wardlake.session import materialize

_CHUNK = "_chunk"


@dataclass(frozen=True)
class Series:
    """Time series definition: one series per value of ``keys``, or a global one without keys.

    ``tiebreak`` orders rows with the same timestamp. ``windowed`` declares one row per key and time
    window, so the length of a series is bounded by its time span rather than by data volume.
    """

    keys: tuple[str, ...]
    time: str
    tiebreak: tuple[str, ...] = ()
    windowed: bool = False

    @property
    def order(self) -> list[str]:
        """The quoted sort columns of the series."""
        return quote_identifiers([self.time, *self.tiebreak])

    def in_order(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by the series keys."""
        return self._whole().orderBy(*_apply_sort_direction(self.order, backward))

    def within(self, start: timedelta, end: timedelta) -> WindowSpec:
        """Return a range window from ``start`` to ``end`` inclusive, relative to each row's time."""
        window = self._whole().orderBy(epoch_seconds(self.time))
        return window.rangeBetween(int(start.total_seconds()), int(end.total_seconds()))

    def _whole(self) -> WindowSpec:
        if not self.windowed:
            raise ValueError(
                "Only a resampled series is short enough for a single window"
            )
        return Window.partitionBy(*quote_identifiers(self.keys))


def carry(
    rows: DataFrame, series: Series, columns: Sequence[str], *, backward: bool = False
) -> DataFrame:
    """Forward-fill nulls within each series, or backward-fill them if ``backward`` is set."""
    if series.windowed:
        running_window = _cumulative_window(series.in_order(backward))
        return rows.withColumns(
            {name: _last_non_null(name).over(running_window) for name in columns}
        )

    sort_key = F.struct(*series.order)
    boundary_agg = F.min_by if backward else F.max_by
    running_window = _cumulative_window(
        Window.partitionBy(_CHUNK).orderBy(
            *_apply_sort_direction(series.order, backward)
        )
    )
    chunked_df = _assign_chunks(rows, series)
    return _fill_from_previous_chunks(
        chunked_df.withColumns(
            {name: _last_non_null(name).over(running_window) for name in columns}
        ),
        _accumulate_chunk_summaries(
            chunked_df,
            series,
            {
                name: boundary_agg(quoted(name), _when_not_null(name, sort_key))
                for name in columns
            },
            _last_non_null,
            backward,
        ),
        columns,
    )


def carry_as_of(rows: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the latest value at or before each row's timestamp.

    If several rows have a value at that latest timestamp, the maximum is used.
    """
    if series.windowed:
        return carry(rows, series, columns)

    chunked_df = _assign_chunks(rows, series)
    time_col = quoted(series.time)
    max_exprs = {name: F.max(quoted(name)) for name in columns}
    per_timestamp_df = chunked_df.groupBy(
        _CHUNK, *quote_identifiers(series.keys), time_col
    ).agg(*(max_exprs[name].alias(name) for name in columns))
    latest_exprs = {
        name: F.max_by(quoted(name), _when_not_null(name, F.col(time_col)))
        for name in columns
    }

    chunk_window = Window.partitionBy(_CHUNK).orderBy(time_col)
    peer_window = chunk_window.rangeBetween(Window.currentRow, Window.currentRow)
    peer_columns = {name: f"_peers_{name}" for name in columns}
    filled_df = (
        chunked_df.withColumns(
            {peer_columns[name]: max_exprs[name].over(peer_window) for name in columns}
        )
        .withColumns(
            {
                name: F.coalesce(
                    quoted(name),
                    _last_non_null(peer_columns[name]).over(
                        _cumulative_window(chunk_window)
                    ),
                )
                for name in columns
            }
        )
        .drop(*peer_columns.values())
    )
    return _fill_from_previous_chunks(
        filled_df,
        _accumulate_chunk_summaries(
            per_timestamp_df, series, latest_exprs, _last_non_null
        ),
        columns,
    )


def forward_fill_with_max_age(
    rows: DataFrame, series: Series, name: str, max_age: timedelta, *, time_as: str
) -> DataFrame:
    """Forward-fill ``name`` for at most ``max_age``, storing each value's timestamp in ``time_as``.

    The age limit makes chunk summaries unnecessary. Each value is replicated to every later day
    within ``max_age``, so that days can be processed independently.
    """
    time_col = column(series.time)
    valid_until = F.coalesce(_when_not_null(name, time_col + max_age), time_col)
    exploded_df = rows.withColumn(
        _CHUNK,
        F.explode_outer(
            F.sequence(to_calendar_date(time_col), to_calendar_date(valid_until))
        ),
    )
    day_window = Window.partitionBy(*quote_identifiers(series.keys), _CHUNK).orderBy(
        *series.order
    )
    filled_df = exploded_df.withColumns(
        {
            name: _last_non_null(name).over(_cumulative_window(day_window)),
            time_as: F.max(_when_not_null(name, time_col)).over(
                _cumulative_window(day_window)
            ),
        }
    )
    is_within_max_age = column(time_as) >= time_col - max_age
    return (
        filled_df.where(to_calendar_date(time_col).eqNullSafe(F.col(_CHUNK)))
        .withColumns(
            {
                col_name: F.when(is_within_max_age, column(col_name))
                for col_name in (name, time_as)
            }
        )
        .drop(_CHUNK)
    )


def each_day(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per ``day`` from ``first`` to ``last``, dropping empty ranges.

    Long ranges, such as open-ended ones that run to the year 9999, are split into years and
    repartitioned across tasks before they are exploded.
    """
    ranges_df = rows.withColumns({"day": first, "_last": last}).where("day <= _last")
    is_long = F.expr("datediff(_last, day) >= 365")
    yearly_ranges_df = (
        ranges_df.where(is_long)
        .withColumn(
            "day", F.expr("explode(sequence(unix_date(day), unix_date(_last), 365))")
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("day", F.date_from_unix_date("day"))
        .withColumn("_last", F.least("_last", F.date_add("day", 364)))
    )
    epoch_days = F.expr("explode(sequence(unix_date(day), unix_date(_last)))")
    exploded_df = (
        ranges_df.where(~is_long)
        .unionByName(yearly_ranges_df)
        .withColumn("day", epoch_days)
        .drop("_last")
    )
    return exploded_df.withColumn("day", F.date_from_unix_date("day"))


def add_row_numbers(rows: DataFrame, series: Series, name: str) -> DataFrame:
    """Add a column ``name`` with the 1-based row number within each series."""
    if series.windowed:
        return rows.withColumn(
            name, F.row_number().over(series.in_order()).cast("bigint")
        )

    chunked_df = _assign_chunks(rows, series)
    chunk_row_number = F.row_number().over(
        Window.partitionBy(_CHUNK).orderBy(*series.order)
    )
    offsets_df = _accumulate_chunk_summaries(
        chunked_df,
        series,
        {name: F.count("*")},
        lambda col_name: F.sum(quoted(col_name)),
    )
    return (
        chunked_df.withColumn(name, chunk_row_number)
        .join(offsets_df, _CHUNK)
        .withColumn(
            name,
            column(name) + F.coalesce(quoted(_carryover_column_name(name)), F.lit(0)),
        )
        .select(*quote_identifiers([*rows.columns, name]))
    )


def _assign_chunks(rows: DataFrame, series: Series) -> DataFrame:
    """Add a chunk key: the series keys and day, or a range partition ID for a global series.

    Series keys are wrapped in a struct so that null keys still match their summary in an equi-join.
    """
    if series.keys:
        chunk_key = F.struct(
            *quote_identifiers(series.keys), to_calendar_date(series.time).alias("_day")
        )
        return rows.withColumn(_CHUNK, chunk_key).repartition(_CHUNK)
    # Range boundaries are sampled, so materialize to keep them stable across reads and retries.
    partitioned_df = rows.repartitionByRange(*series.order)
    return materialize(partitioned_df.withColumn(_CHUNK, F.spark_partition_id()))


def _accumulate_chunk_summaries(
    chunked_df: DataFrame,
    series: Series,
    summary_exprs: Mapping[str, Column],
    cumulative_agg: Callable[[str], Column],
    backward: bool = False,
) -> DataFrame:
    """Return one row per chunk with ``cumulative_agg`` over the summaries of all preceding chunks."""
    keys = quote_identifiers(series.keys)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*_apply_sort_direction([_CHUNK], backward))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked_df.groupBy(_CHUNK, *keys)
        .agg(*(expr.alias(name) for name, expr in summary_exprs.items()))
        .select(
            _CHUNK,
            *(
                cumulative_agg(name)
                .over(preceding_window)
                .alias(_carryover_column_name(name))
                for name in summary_exprs
            ),
        )
    )


def _fill_from_previous_chunks(
    chunked_df: DataFrame, carryover_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill the leading nulls of each chunk with the carryover from preceding chunks."""
    return chunked_df.join(carryover_df, _CHUNK).select(
        *(
            (
                F.coalesce(quoted(name), quoted(_carryover_column_name(name))).alias(
                    name
                )
                if name in columns
                else quoted(name)
            )
            for name in chunked_df.columns
            if name != _CHUNK
        )
    )


def _carryover_column_name(name: str) -> str:
    return f"_earlier_{name}"


def _last_non_null(name: str) -> Column:
    return F.last(quoted(name), ignorenulls=True)


def _when_not_null(name: str, result: Column) -> Column:
    return F.when(F.isnotnull(quoted(name)), result)


def _apply_sort_direction(
    sort_columns: Sequence[str], backward: bool
) -> list[Column | str]:
    return [F.desc(name) if backward else name for name in sort_columns]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
