"""Readings: numeric bedside and laboratory events from the source tables, mapped to concepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import column
from wardlake.functions.numbers import is_finite
from wardlake.functions.times import HOUR, to_calendar_date, window_start
from wardlake.operators.frames import union_with_labels
from wardlake.operators.lookup import Lookup
from wardlake.operators.reshape import WINDOW, pivot, resample
from wardlake.operators.series import Series
from wardlake.sources.hospital import Sources

MEASUREMENT_TABLES = ("chartevents", "labevents")
PATIENT_KEY = ("subject_id",)
PATIENT_TIME_KEY = ("subject_id", "charttime")
PATIENT_WINDOW_KEY = ("subject_id", WINDOW)

TIMESTAMP_SERIES = Series(PATIENT_KEY, "charttime")
WINDOW_SERIES = Series(PATIENT_KEY, WINDOW, windowed=True)


def read_measurement_events(
    sources: Sources, tables: Sequence[str] = MEASUREMENT_TABLES
) -> DataFrame:
    """Union the bedside and laboratory events, tagging each row with its ``source_table``."""
    return union_with_labels(dict(zip(tables, sources.check(*tables))), "source_table")


def is_outside_limits(value: Column | str) -> Column:
    """Check whether ``value`` is strictly outside its concept's limits; false if none are defined."""
    value = column(value)
    return ((value < F.col("min_value")) | (value > F.col("max_value"))).eqNullSafe(
        True
    )


def to_readings(
    events: DataFrame,
    vocabulary: Lookup,
    concepts: Sequence[str] | None = None,
    *,
    plausible: bool = True,
) -> DataFrame:
    """Map ``events`` to long-format readings, optionally filtered to ``concepts``.

    Only mapped events with a timestamp and a finite ``valuenum`` (renamed to ``value``) are kept.
    With ``plausible``, values outside their concept's limits are dropped. Units are not converted.
    ``events`` may be a streaming DataFrame.
    """
    if concepts is not None:
        vocabulary = vocabulary.where(F.col("concept_name").isin(*concepts))
    mapped_df = vocabulary.match(
        events.where(F.isnotnull("charttime") & is_finite("valuenum"))
    )
    if plausible:
        mapped_df = mapped_df.where(~is_outside_limits("valuenum"))
    lineage_cols = ["source_table"] if "source_table" in events.columns else []
    return mapped_df.selectExpr(
        *PATIENT_TIME_KEY, *lineage_cols, "concept_name", "valuenum AS value"
    )


def load_readings(
    sources: Sources,
    concepts: Sequence[str] | None = None,
    *,
    plausible: bool = True,
    tables: Sequence[str] = MEASUREMENT_TABLES,
) -> DataFrame:
    """Load readings from the source ``tables``."""
    events = read_measurement_events(sources, tables)
    return to_readings(events, sources.vocabulary, concepts, plausible=plausible)


def pivot_by_timestamp(long_df: DataFrame, concepts: Sequence[str]) -> DataFrame:
    """Pivot to one row per patient and timestamp, averaging each concept's values."""
    return pivot(long_df, PATIENT_TIME_KEY, concepts)


def compute_hourly_means(long_df: DataFrame, concepts: Sequence[str]) -> DataFrame:
    """Compute the mean of each concept, with one row per patient and hour that has readings.

    Values with the same timestamp are averaged first, so duplicates are not double-counted.
    """
    wide_df = pivot_by_timestamp(long_df, concepts)
    return resample(
        wide_df,
        PATIENT_KEY,
        "charttime",
        wide_df.columns[len(PATIENT_TIME_KEY) :],
        HOUR,
    )


def compute_long_hourly_means(long_df: DataFrame) -> DataFrame:
    """Compute hourly means in long format, with one row per patient, hour and concept.

    Uses the same averaging as ``compute_hourly_means``, for any number of concepts. Both
    aggregations share one shuffle by patient and day, in which adjacent rows compress well.
    """
    mean_expr = F.avg("value").alias("value")
    valid_df = long_df.where(is_finite("value")).withColumn(
        "_day", to_calendar_date("charttime")
    )
    partitioned_df = valid_df.select(
        *PATIENT_KEY, "_day", "concept_name", "charttime", "value"
    )
    partitioned_df = partitioned_df.repartition(*PATIENT_KEY, "_day")
    timestamp_means = partitioned_df.groupBy(
        *PATIENT_TIME_KEY, "_day", "concept_name"
    ).agg(mean_expr)
    hour = window_start("charttime", HOUR).alias(WINDOW)
    return (
        timestamp_means.groupBy(*PATIENT_KEY, "_day", hour, "concept_name")
        .agg(mean_expr)
        .drop("_day")
    )
