"""Audits and summaries of the hourly SOFA scores and their inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.concepts import HIGH_SOFA_THRESHOLD, PLAUSIBLE_RANGES, SOFA_INPUTS
from wardlake.functions.bands import is_out_of_range
from wardlake.functions.columns import quoted
from wardlake.functions.physiology import ROOM_AIR_FIO2, mean_arterial_pressure
from wardlake.operators.ranking import top_n_rows, get_most_frequent_key
from wardlake.operators.reshape import WINDOW
from wardlake.operators.series import add_row_numbers
from wardlake.operators.statistics import describe
from wardlake.plans.readings import (
    PATIENT_WINDOW_KEY,
    WINDOW_SERIES,
    compute_hourly_means,
    load_readings,
)
from wardlake.plans.sofa import SOFA, compute_hourly_scores
from wardlake.sources.hospital import Sources

PLAUSIBLE_INPUTS = {
    component.parameter: PLAUSIBLE_RANGES[component.name]
    for component in SOFA.components
}


def check_plausibility(
    wide_df: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_INPUTS
) -> DataFrame:
    """Return one row per column in ``ranges``, with status ``empty``, ``warning`` or ``ok``."""
    checks = [
        F.struct(
            F.lit(name).alias("input_name"),
            F.count(quoted(name)).alias("n_values"),
            F.max(quoted(name)).alias("max_value"),
            F.count_if(is_out_of_range(name, low, high)).alias("n_implausible"),
        )
        for name, (low, high) in ranges.items()
    ]
    status = (
        F.when(F.col("n_values") == 0, "empty")
        .when(F.col("n_implausible") > 0, "warning")
        .otherwise("ok")
    )
    results_df = wide_df.agg(F.array(*checks).alias("checks")).select(
        F.inline("checks")
    )
    return results_df.withColumn("status", status)


def audit_plausibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag unfiltered hourly inputs that are empty or have implausible values before scoring."""
    concepts = [name for name in SOFA_INPUTS if name != "fio2"]
    hourly_df = compute_hourly_means(
        load_readings(Sources(spark, source_dir), concepts, plausible=False), concepts
    )
    derived_columns = {
        "pf_ratio": F.col("pao2") / ROOM_AIR_FIO2,
        "map_calc": mean_arterial_pressure(),
    }
    return check_plausibility(hourly_df.withColumns(derived_columns))


def get_high_scores(
    scores_df: DataFrame, threshold: int = HIGH_SOFA_THRESHOLD, examples: int = 5
) -> DataFrame:
    """Return the first ``examples`` scores above ``threshold``; ``high_rows`` is the full count."""
    high_scores_df = scores_df.where(F.col(SOFA.name) > threshold).select(
        *PATIENT_WINDOW_KEY, SOFA.name
    )
    return top_n_rows(high_scores_df, examples).withColumn(
        "high_rows", high_scores_df.agg(F.count("*")).scalar()
    )


def audit_high_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count SOFA totals above 15, which are rare enough to suggest bad data, and list five."""
    return get_high_scores(compute_hourly_scores(Sources(spark, source_dir)))


def describe_gold_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each hourly input and score."""
    measures_df = compute_hourly_scores(Sources(spark, source_dir)).drop(
        *PATIENT_WINDOW_KEY
    )
    return describe({"sofa_hourly": measures_df}).drop("table_name")


def get_longest_timeline(gold_df: DataFrame) -> DataFrame:
    """Return the timeline of the patient with the most rows, with a time-ordered ``row_no``."""
    top_subject_id = (
        get_most_frequent_key(gold_df, "subject_id").select("subject_id").scalar()
    )
    timeline_df = add_row_numbers(
        gold_df.where(F.col("subject_id") == top_subject_id), WINDOW_SERIES, "row_no"
    )
    return timeline_df.select("row_no", *map(quoted, gold_df.columns)).orderBy(WINDOW)


def get_top_patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hourly scores, components and inputs of the patient with the most rows."""
    return get_longest_timeline(compute_hourly_scores(Sources(spark, source_dir)))
