"""Four legacy gold configurations, kept so that existing results can be reproduced.

Each has known defects, which are intentionally preserved and documented below. For new work, use
``plans.sofa`` or custom settings.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardlake import concepts
from wardlake.operators.formulas import Formula
from wardlake.operators.frames import create_local_df
from wardlake.operators.report import CHECK_SCHEMA
from wardlake.operators.scores import Component, Score
from wardlake.plans import sofa
from wardlake.plans.gold_wide import MEAN_PRESSURE, run_gold
from wardlake.plans.settings import Aggregation, GoldSettings, Imputation, Pivot
from wardlake.plans.silver import ensure_silver, silver_clean, build_silver_from_sources
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake

# These thresholds are exclusive, so a value exactly on a threshold scores one point too low.
STRICT_LIVER = replace(sofa.LIVER, inclusive=False)
STRICT_RENAL = replace(sofa.RENAL, inclusive=False)
STRICT_CNS = Component(
    "cns", "gcs_total", (14, 12, 9, 5), valid_range=concepts.GCS_RANGE
)

_ROOM_AIR_RATIO = Formula("pf_ratio", "pao2 / 0.21", ("pao2",))
_STAY_KEY = ("subject_id", "hadm_id", "stay_id")

# The cardiovascular component is skipped because it defines five scores for two thresholds.
_FIVE_ORGAN_SOFA = Score(
    "sofa_score",
    (
        sofa.RESPIRATORY,
        sofa.COAGULATION,
        STRICT_LIVER,
        STRICT_RENAL,
        STRICT_CNS,
        replace(sofa.CARDIOVASCULAR, scores=(0, 1, 2, 3, 4)),
    ),
)

# Thresholds and scores are both ordered from worst to best. The last matching threshold takes
# precedence, so every component scores either 0 or its maximum, and the scale is inverted.
_DESCENDING_POINTS = (4, 3, 2, 1, 0)
_INVERTED_SOFA = Score(
    "sofa_score",
    (
        Component("respiratory", "pf_ratio", (100, 200, 300, 400), _DESCENDING_POINTS),
        Component("cardiovascular", "mean_bp", (70,), (1, 0)),
        Component("coagulation", "platelets", (20, 50, 100, 150), _DESCENDING_POINTS),
        Component(
            "cns",
            "gcs_total",
            (6, 9, 12, 14),
            _DESCENDING_POINTS,
            valid_range=concepts.GCS_RANGE,
        ),
        Component(
            "liver", "bilirubin", (12, 6, 2, 1.2), _DESCENDING_POINTS, "ascending"
        ),
        Component(
            "renal", "creatinine", (5, 3.5, 2, 1.2), _DESCENDING_POINTS, "ascending"
        ),
    ),
)

DEFAULT = GoldSettings(
    pivot=Pivot(columns=concepts.ALL_CONCEPTS),
    scores=(
        Score(
            "sofa_score",
            (
                replace(sofa.CARDIOVASCULAR, parameter="mean_bp"),
                sofa.COAGULATION,
                STRICT_LIVER,
                STRICT_RENAL,
                replace(sofa.CNS, name="neurological"),
            ),
        ),
    ),
)
HOURLY_LOCF = GoldSettings(
    output_table="gold.sofa_hourly_locf",
    pivot=Pivot(columns=concepts.COMPARISON_CONCEPTS),
    formulas=(_ROOM_AIR_RATIO, MEAN_PRESSURE),
    scores=(_FIVE_ORGAN_SOFA,),
)
DAILY_MEDIAN = GoldSettings(
    output_table="gold.sofa_daily_median",
    pivot=Pivot(
        index_cols=(*_STAY_KEY, "charttime"), columns=concepts.BEDSIDE_CONCEPTS
    ),
    aggregation=Aggregation("24H", "median"),
    imputation=Imputation("median", group_by=_STAY_KEY),
    formulas=(_ROOM_AIR_RATIO, MEAN_PRESSURE),
    scores=(_FIVE_ORGAN_SOFA,),
)
DAILY_LAST = GoldSettings(
    output_table="gold.sofa_daily_last",
    pivot=Pivot(columns=concepts.COMPARISON_CONCEPTS),
    aggregation=Aggregation("24H", "mean"),
    imputation=Imputation("last"),
    formulas=(_ROOM_AIR_RATIO,),
    scores=(_INVERTED_SOFA,),
)

# A user-defined variant that fixes the cardiovascular bands but references a missing input column.
TWO_HOURLY_DRAFT = replace(
    HOURLY_LOCF,
    output_table="gold.sofa_two_hourly",
    aggregation=Aggregation("2h"),
    scores=(
        replace(
            _FIVE_ORGAN_SOFA,
            components=(
                *_FIVE_ORGAN_SOFA.components[:-1],
                sofa.CARDIOVASCULAR,
                Component("metabolic", "lactate", (2, 4), (0, 1, 2), "ascending"),
            ),
        ),
    ),
)

COMPARED_METHODS = {
    "hourly_locf": HOURLY_LOCF,
    "daily_median": DAILY_MEDIAN,
    "daily_last": DAILY_LAST,
}


def preset_default(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build forward-filled hourly means and a five-component score from the stored silver table.

    Outliers are not removed, the GCS total is not range-checked, and there is no respiratory
    component. If the silver table does not exist, it is first built from the sources.
    """
    lake = Lake.at(spark, lake_dir)
    ensure_silver(Sources(spark, source_dir), lake)
    return run_gold(lake, DEFAULT, save_mode="replace").rows


def preset_hourly_locf(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score forward-filled hourly means. Assumes room air and skips the cardiovascular component."""
    return _run_on_clean_silver(HOURLY_LOCF, spark, source_dir, lake_dir)


def preset_daily_median(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score daily medians per ICU stay. Lab rows have no stay ID, so only the GCS total is scored."""
    return _run_on_clean_silver(DAILY_MEDIAN, spark, source_dir, lake_dir)


def preset_daily_last(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score daily means imputed with the last known value.

    The score bands are inverted, so healthy patients score 21.
    """
    return _run_on_clean_silver(DAILY_LAST, spark, source_dir, lake_dir)


def gold_run_warnings(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    settings: GoldSettings = TWO_HOURLY_DRAFT,
) -> DataFrame:
    """Write a gold table from all silver rows, including outliers, and return its audit checks.

    The result has one row per component input and one for the total, so skipped components, wrong
    units or unusually high scores can be caught before the table is used downstream.
    """
    silver_df = build_silver_from_sources(Sources(spark, source_dir))
    run = run_gold(Lake.at(spark, lake_dir), settings, silver_df, save_mode="replace")
    return create_local_df(spark, run.report.checks, CHECK_SCHEMA)


def _run_on_clean_silver(
    settings: GoldSettings, spark: SparkSession, source_dir: str, lake_dir: str | None
) -> DataFrame:
    silver_df = silver_clean(spark, source_dir)
    return run_gold(
        Lake.at(spark, lake_dir), settings, silver_df, save_mode="replace"
    ).rows
