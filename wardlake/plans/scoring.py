"""Jobs that apply configurable formulas and scores to the hourly means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.concepts import ALIASES, CORE_CONCEPTS
from wardlake.operators.formulas import Formula, apply_formulas
from wardlake.operators.report import RunReport
from wardlake.operators.scores import Component, Score, add_scores
from wardlake.plans import sofa
from wardlake.plans.gold_wide import MEAN_PRESSURE, SHOCK_INDEX
from wardlake.plans.presets import STRICT_CNS, STRICT_LIVER, STRICT_RENAL
from wardlake.plans.readings import (
    PATIENT_WINDOW_KEY,
    compute_hourly_means,
    load_readings,
)
from wardlake.plans.resampling import resample_mean
from wardlake.session import store
from wardlake.sources.hospital import Sources

# The last formula applies only if the table has a lactate column.
BEDSIDE_FORMULAS = (
    Formula("room_air", "0.21"),
    MEAN_PRESSURE,
    SHOCK_INDEX,
    Formula("pf_ratio", "pao2 / fio2", ("pao2", "fio2")),
    Formula("pf_room_air", "pao2 / room_air", ("pao2", "room_air")),
    Formula("fio2", "fio2 * 100", ("fio2",)),
    Formula("lactate_mg_dl", "lactate * 9.008", ("lactate",)),
)

# Sample definitions with no clinical meaning. They demonstrate points outside 0 to 4, a capped
# total, unsorted thresholds, and a component (pulse) that is skipped for having too few scores.
SAMPLE_SCORES = (
    Score(
        "organ",
        tuple(
            replace(component, scores=(0, 5, 10, 15, 20))
            for component in (STRICT_LIVER, STRICT_RENAL)
        ),
    ),
    Score(
        "circulation",
        (
            Component("pressure", "sbp", (90, 110, 70), (1, 5, 2, 9)),
            Component("pulse", "heart_rate", (100, 130), (0, 1), "ascending"),
        ),
    ),
)

RANGE_CHECKED_SCORE = Score(
    "total", (STRICT_CNS, sofa.COAGULATION), ignore_empty=True, prefixed=False
)

# References its inputs by OMOP concept ID or name, so it can be applied to external tables.
PORTABLE_SCORE = Score(
    "total",
    (
        replace(sofa.RESPIRATORY, parameter="PaO2_FiO2_ratio"),
        replace(STRICT_CNS, parameter=3007194),
        replace(sofa.COAGULATION, parameter="Platelets"),
        replace(STRICT_LIVER, parameter="Bilirubin.total"),
        replace(STRICT_RENAL, parameter="Creatinine"),
    ),
    aliases=ALIASES,
    prefixed=False,
)


def derive_formulas(
    spark: SparkSession,
    source_dir: str,
    formulas: Sequence[Formula] = BEDSIDE_FORMULAS,
    concepts: Sequence[str] = ("heart_rate", "sbp", "dbp", "pao2", "fio2"),
    report: RunReport | None = None,
) -> DataFrame:
    """Apply ``formulas``, in order, to the unfiltered, unimputed hourly means of ``concepts``."""
    return apply_formulas(
        _load_unfiltered_hourly_means(spark, source_dir, concepts), formulas, report
    )


def score_custom_bands(
    spark: SparkSession,
    source_dir: str,
    scores: Sequence[Score] = SAMPLE_SCORES,
    report: RunReport | None = None,
) -> DataFrame:
    """Compute several threshold ``scores`` on the hourly means of the core concepts in one run."""
    return add_scores(resample_mean(spark, source_dir), scores, report).drop(
        *CORE_CONCEPTS
    )


def score_valid_range(
    spark: SparkSession, source_dir: str, report: RunReport | None = None
) -> DataFrame:
    """Score unfiltered hourly means, returning a null score for an out-of-range GCS total.

    Components with no input data are skipped during scoring and added here as null columns.
    """
    score = RANGE_CHECKED_SCORE
    hourly_df = _load_unfiltered_hourly_means(
        spark, source_dir, ["gcs_total", "platelets"]
    )
    scored_df = add_scores(store(hourly_df), [score], report)
    skipped_cols = [
        name for name in score.component_columns if name not in scored_df.columns
    ]
    result_df = scored_df.withColumns(
        dict.fromkeys(skipped_cols, F.lit(None).cast("int"))
    )
    return result_df.select(*hourly_df.columns, *score.component_columns, score.name)


def score_foreign_table(
    wide_df: DataFrame, score: Score = PORTABLE_SCORE, report: RunReport | None = None
) -> DataFrame:
    """Score a wide table with columns named by ID or alias; ``report`` records the columns used."""
    value_cols = [name for name in wide_df.columns if name not in PATIENT_WINDOW_KEY]
    return add_scores(wide_df, [score], report).drop(*value_cols)


def _load_unfiltered_hourly_means(
    spark: SparkSession, source_dir: str, concepts: Sequence[str]
) -> DataFrame:
    return compute_hourly_means(
        load_readings(Sources(spark, source_dir), concepts, plausible=False), concepts
    )
