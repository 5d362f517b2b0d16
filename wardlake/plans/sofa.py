"""Hourly SOFA organ-failure scores using the standard thresholds.

This simplified score excludes vasopressors and urine output, so its maximum is 22.
``clinical.organ_failure`` includes both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.concepts import SOFA_INPUTS
from wardlake.functions.physiology import mean_arterial_pressure, pf_ratio
from wardlake.operators.reshape import WINDOW
from wardlake.operators.scores import Component, Score, add_scores
from wardlake.operators.series import carry
from wardlake.plans.readings import (
    PATIENT_WINDOW_KEY,
    WINDOW_SERIES,
    compute_hourly_means,
    load_readings,
)
from wardlake.sources.csv_files import export_csv, read_export
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

# Standard bands: each threshold crossed adds one point.
RESPIRATORY = Component("respiratory", "pf_ratio", (400, 300, 200, 100))
CARDIOVASCULAR = Component("cardiovascular", "map_calc", (70, 65), scores=(0, 1, 2))
COAGULATION = Component("coagulation", "platelets", (150, 100, 50, 20))
CNS = Component("cns", "gcs_total", (15, 13, 10, 6))
LIVER = Component(
    "liver", "bilirubin", (1.2, 2, 6, 12), direction="ascending", inclusive=True
)
RENAL = Component(
    "renal", "creatinine", (1.2, 2, 3.5, 5), direction="ascending", inclusive=True
)

SOFA = Score(
    "sofa_score", (RESPIRATORY, CARDIOVASCULAR, COAGULATION, CNS, LIVER, RENAL)
)
SCORED_COLUMNS = (
    *(component.parameter for component in SOFA.components),
    *SOFA.component_columns,
    SOFA.name,
)

HOURLY_SOFA = TableSpec("gold.sofa_hourly", time=WINDOW)


def score_imputed_hours(hourly_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score imputed hourly rows. An input that is still missing scores 0."""
    derived_df = hourly_df.withColumns(
        {"pf_ratio": pf_ratio(), "map_calc": mean_arterial_pressure()}
    )
    return add_scores(derived_df, [SOFA]).select(
        *PATIENT_WINDOW_KEY, *SCORED_COLUMNS, *keep
    )


def score_hours(hourly_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score hourly means after forward-filling each input."""
    return score_imputed_hours(carry(hourly_df, WINDOW_SERIES, SOFA_INPUTS), keep)


def compute_hourly_inputs(sources: Sources) -> DataFrame:
    """Compute the hourly means of the SOFA inputs, without imputation."""
    return compute_hourly_means(load_readings(sources, SOFA_INPUTS), SOFA_INPUTS)


def compute_hourly_scores(sources: Sources) -> DataFrame:
    """Compute the SOFA score for every patient-hour with at least one measured input."""
    return score_hours(compute_hourly_inputs(sources))


def sofa_hourly(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute hourly SOFA scores per patient from raw events and write them to a gold table."""
    table = Lake.at(spark, lake_dir).table(HOURLY_SOFA)
    table.replace(compute_hourly_scores(Sources(spark, source_dir)))
    return table.read()


def gold_csv_export(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the hourly scores as CSV for downstream tools, then read back the exported rows."""
    scores_df = compute_hourly_scores(Sources(spark, source_dir))
    export_dir = Lake.at(spark, lake_dir).export_path("sofa_hourly")
    export_csv(scores_df, export_dir)
    return read_export(spark, export_dir, scores_df.schema)
