"""Jobs that impute missing values in the core concepts, one per imputation strategy.

Unless noted otherwise, each job starts from the hourly means and adds no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.concepts import CORE_CONCEPTS
from wardlake.functions.times import DAY, HOUR
from wardlake.operators.frames import union_with_labels
from wardlake.operators.impute import fill_grid, impute
from wardlake.operators.reshape import WINDOW, pivot
from wardlake.operators.series import Series
from wardlake.plans.readings import (
    PATIENT_KEY,
    PATIENT_TIME_KEY,
    WINDOW_SERIES,
    load_readings,
)
from wardlake.plans.resampling import resample_mean
from wardlake.session import materialize
from wardlake.sources.hospital import Sources

COHORT_SERIES = Series((), WINDOW, tiebreak=PATIENT_KEY)

# Sentinel for "not measured"; unambiguous because no core concept can be negative.
MISSING_MARKER = -1.0


def impute_locf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill each patient's values with no age limit. Future values are never used."""
    return impute(
        resample_mean(spark, source_dir), WINDOW_SERIES, CORE_CONCEPTS, "locf"
    )


def impute_nocb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backward-fill each patient's values with no lookahead limit."""
    return impute(
        resample_mean(spark, source_dir), WINDOW_SERIES, CORE_CONCEPTS, "nocb"
    )


def impute_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill each unresampled bedside or laboratory row with the latest values as of its timestamp.

    Bedside and laboratory rows with the same timestamp fill each other's nulls.
    """
    long_df = load_readings(Sources(spark, source_dir), CORE_CONCEPTS)
    wide_df = pivot(long_df, [*PATIENT_TIME_KEY, "source_table"], CORE_CONCEPTS)
    return impute(
        wide_df,
        Series(PATIENT_KEY, "charttime", ("source_table",)),
        CORE_CONCEPTS,
        "last",
    )


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute with the mean of all the patient's hourly values, including later ones."""
    return impute(
        resample_mean(spark, source_dir), WINDOW_SERIES, CORE_CONCEPTS, "mean"
    )


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute with the exact median of all the patient's hourly values, including later ones."""
    return impute(
        resample_mean(spark, source_dir), WINDOW_SERIES, CORE_CONCEPTS, "median"
    )


def impute_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute with zero and separately with a sentinel; union the results, labelled by ``method``."""
    return _impute_with_each_method(
        resample_mean(spark, source_dir), ["zero", "constant"]
    )


def impute_global_stat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute with the cohort mean and separately with the exact cohort median."""
    return _impute_with_each_method(
        materialize(resample_mean(spark, source_dir)), ["mean", "median"]
    )


def impute_global_carry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill and separately backward-fill, treating all patients as one time-ordered series."""
    return _impute_with_each_method(
        materialize(resample_mean(spark, source_dir)), ["locf", "nocb"]
    )


def impute_median_then_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute with the patient median, then fill remaining nulls with that result's cohort median."""
    return impute(
        materialize(impute_median(spark, source_dir)),
        COHORT_SERIES,
        CORE_CONCEPTS,
        "median",
    )


def impute_hourly_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reindex each patient to a regular hourly grid and forward-fill for at most 24 hours."""
    return fill_grid(
        resample_mean(spark, source_dir), WINDOW_SERIES, CORE_CONCEPTS, HOUR, DAY
    )


def _impute_with_each_method(hourly_df: DataFrame, methods: Sequence[str]) -> DataFrame:
    imputed_by_method = {
        method: impute(hourly_df, COHORT_SERIES, CORE_CONCEPTS, method, MISSING_MARKER)
        for method in methods
    }
    return union_with_labels(imputed_by_method, "method")
