"""Full daily SOFA scoring and detection of score rises that indicate organ dysfunction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.bedside import get_administered_inputs
from wardlake.concepts import VASOPRESSORS
from wardlake.functions.bands import score_by_thresholds, below
from wardlake.functions.columns import sum_of
from wardlake.functions.numbers import is_finite
from wardlake.functions.times import (
    DAY,
    to_calendar_date,
    last_date_in_interval,
    start_of_day,
)
from wardlake.operators.reshape import WINDOW
from wardlake.operators.series import Series, each_day
from wardlake.plans.readings import PATIENT_KEY, PATIENT_WINDOW_KEY, WINDOW_SERIES
from wardlake.plans.sofa import CARDIOVASCULAR, RENAL, SOFA, compute_hourly_scores
from wardlake.session import store
from wardlake.sources.hospital import Sources

PATIENT_DAY = ("subject_id", "day_start")
DAYS = Series(PATIENT_KEY, "day_start", windowed=True)

# Sepsis-3 defines organ dysfunction as a rise of at least this many points.
SOFA_RISE_THRESHOLD = 2

PLAUSIBLE_URINE_ML = (0, 1000)


def sofa_daily_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily SOFA per patient from component maxima plus vasopressor and urine criteria."""
    sources = Sources(spark, source_dir)
    daily_scores = store(
        compute_hourly_scores(sources)
        .groupBy(*PATIENT_KEY, start_of_day(WINDOW).alias("day_start"))
        .agg(*(F.max(name).alias(name) for name in SOFA.component_columns))
    )
    cardiovascular_col = SOFA.column_of(CARDIOVASCULAR)
    renal_col = SOFA.column_of(RENAL)
    return (
        daily_scores.join(
            _score_vasopressors(sources, daily_scores), list(PATIENT_DAY), "left"
        )
        .join(_score_urine_output(sources), list(PATIENT_DAY), "left")
        .withColumn(
            cardiovascular_col, F.greatest(cardiovascular_col, "vasopressor_points")
        )
        .withColumn(renal_col, F.greatest(renal_col, "urine_points"))
        .select(*PATIENT_DAY, "urine_ml", *SOFA.component_columns)
        .withColumn(SOFA.name, sum_of(SOFA.component_columns))
    )


def find_score_rises(
    scores: DataFrame, min_rise: int = SOFA_RISE_THRESHOLD, lookback: timedelta = DAY
) -> DataFrame:
    """Return the first window of each run scoring at least ``min_rise`` above its ``baseline``.

    The baseline is the minimum total score in the ``lookback`` period before each window.
    """
    lookback_window = WINDOW_SERIES.within(-lookback, timedelta(seconds=-1))
    is_elevated = (F.col("rise") >= min_rise).eqNullSafe(True)
    return (
        scores.select(
            *PATIENT_WINDOW_KEY,
            SOFA.name,
            F.min(SOFA.name).over(lookback_window).alias("baseline"),
        )
        .withColumn("rise", F.col(SOFA.name) - F.col("baseline"))
        .withColumn(
            "is_new",
            is_elevated
            & ~F.lag(is_elevated, default=False).over(WINDOW_SERIES.in_order()),
        )
        .where("is_new")
        .drop("is_new")
    )


def sofa_rise_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the onset hour of each SOFA rise of two or more points within 24 hours."""
    return find_score_rises(compute_hourly_scores(Sources(spark, source_dir)))


def _score_vasopressors(sources: Sources, daily_scores: DataFrame) -> DataFrame:
    """Return maximum daily vasopressor points within each patient's ``daily_scores`` date range."""
    day = to_calendar_date("day_start")
    date_ranges = daily_scores.groupBy(*PATIENT_KEY).agg(
        F.min(day).alias("since"), F.max(day).alias("until")
    )
    start_date = F.greatest(to_calendar_date("starttime"), "since")
    end_date = F.least(last_date_in_interval("starttime", "endtime"), "until")
    drug, rate = F.col("concept_name"), F.col("rate")
    infusions = sources.vocabulary.where(drug.isin(*VASOPRESSORS)).match(
        get_administered_inputs(sources).where(
            is_finite(rate) & (rate > 0) & (F.col("rateuom") == "mcg/kg/min")
        )
    )
    # SOFA dose thresholds, in mcg/kg/min.
    points = (
        F.when(drug == "dobutamine", 2)
        .when(drug == "dopamine", F.when(rate > 15, 4).when(rate > 5, 3).otherwise(2))
        .otherwise(F.when(rate > 0.1, 4).otherwise(3))
    )
    return (
        each_day(infusions.join(date_ranges, list(PATIENT_KEY)), start_date, end_date)
        .groupBy(*PATIENT_KEY, start_of_day("day").alias("day_start"))
        .agg(F.max(points).alias("vasopressor_points"))
    )


def _score_urine_output(sources: Sources) -> DataFrame:
    """Sum daily urine output, assigning renal points only if both adjacent days also have data."""
    urine = sources.vocabulary.where(F.col("concept_name") == "urine").match(
        sources.table("outputevents").where(F.col("value").between(*PLAUSIBLE_URINE_ML))
    )
    daily_urine = urine.groupBy(
        *PATIENT_KEY, start_of_day("charttime").alias("day_start")
    ).agg(F.sum("value").alias("urine_ml"))
    is_complete_day = F.count("*").over(DAYS.within(-DAY, DAY)) == 3
    points = score_by_thresholds(F.col("urine_ml"), below, (500, 200), (0, 3, 4))
    return daily_urine.withColumn("urine_points", F.when(is_complete_day, points))
