"""Gold layer from per-concept rules: aggregation, valid range and three-stage imputation."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.concepts import CATEGORIES, VASOPRESSORS
from wardlake.functions.columns import quote_identifiers, sum_of
from wardlake.functions.physiology import pao2_from_spo2
from wardlake.functions.times import DAY, HOUR, duration, seconds_between, window_start
from wardlake.operators.impute import fill_with_constants
from wardlake.operators.report import RunReport
from wardlake.operators.reshape import WINDOW, get_column_labels, pivot
from wardlake.operators.scores import Score, add_scores, audit_scores
from wardlake.operators.series import carry
from wardlake.plans import sofa
from wardlake.plans.gold_wide import GoldRun
from wardlake.plans.readings import PATIENT_WINDOW_KEY, WINDOW_SERIES
from wardlake.plans.settings import (
    ConceptRule,
    ConceptSettings,
    parse_settings,
    read_bundled_config,
)
from wardlake.plans.silver import SILVER, build_silver_from_sources
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

FOUR_HOURLY_SETTINGS = parse_settings(read_bundled_config("four_hourly_sofa"))
WINDOW_LENGTH, WINDOW_OFFSET = map(
    duration, (FOUR_HOURLY_SETTINGS.time_window, FOUR_HOURLY_SETTINGS.window_offset)
)

# Columns that have no nulls after imputation with the four-hour configuration.
_COMPLETE = (
    *CATEGORIES["vitals"],
    *("gcs_total", "creatinine", "bilirubin", "pao2", "platelets", "fio2", "urine"),
    *VASOPRESSORS,
    "ventilation",
)

_SOFA_ON_MEASURED_PRESSURE = replace(
    sofa.SOFA,
    components=tuple(
        (
            replace(component, parameter="mean_bp")
            if component is sofa.CARDIOVASCULAR
            else component
        )
        for component in sofa.SOFA.components
    ),
)


def aggregate_windows(
    silver_df: DataFrame, settings: ConceptSettings = FOUR_HOURLY_SETTINGS
) -> DataFrame:
    """Aggregate each concept's valid values per patient and window, and flag ``ventilation``.

    Values with the same timestamp are not averaged first, so that volumes sum correctly.
    """
    rules = settings.concepts
    concept = F.col("concept_name")
    is_valid = F.coalesce(
        *(F.when(concept == name, _in_range(rules[name])) for name in rules)
    )
    length = duration(settings.time_window)
    offset = duration(settings.window_offset)
    start = window_start("charttime", length, offset)
    valid_df = silver_df.where(concept.isin(*rules) & is_valid).withColumn(
        WINDOW, start
    )
    agg_methods = {name: rule.aggregate for name, rule in rules.items()}
    windows_df = pivot(valid_df, PATIENT_WINDOW_KEY, list(rules), methods=agg_methods)
    if "ventilation" not in settings.calculated:
        return windows_df
    is_ventilated = F.isnotnull("vent_mode") | (F.col("vent_status") > 0)
    return windows_df.withColumn("ventilation", F.when(is_ventilated, 1).otherwise(0))


def impute_with_fallbacks(
    windows_df: DataFrame, settings: ConceptSettings = FOUR_HOURLY_SETTINGS
) -> DataFrame:
    """Impute nulls from related concepts, then by forward fill, then with clinically normal values."""
    estimates = {
        "gcs_total": sum_of(["gcs_eye", "gcs_verbal", "gcs_motor"]),
        "pao2": pao2_from_spo2(),
    }
    estimated_df = windows_df.withColumns(
        {name: F.coalesce(name, estimates[name]) for name in settings.estimates}
    )
    rules = {
        name: settings.concepts.get(label, ConceptRule())
        for name, label in get_column_labels(windows_df, PATIENT_WINDOW_KEY).items()
    }
    forward_filled_df = carry(
        estimated_df,
        WINDOW_SERIES,
        [name for name, rule in rules.items() if rule.carry],
    )
    normal_values = {
        name: float(rule.normal)
        for name, rule in rules.items()
        if rule.normal is not None
    }
    return fill_with_constants(forward_filled_df, normal_values)


def score_windows(
    imputed_df: DataFrame,
    settings: ConceptSettings = FOUR_HOURLY_SETTINGS,
    report: RunReport | None = None,
) -> DataFrame:
    """Add the enabled calculated concepts and select the configured output columns."""
    trailing_24h_window = WINDOW_SERIES.within(timedelta(seconds=1) - DAY, timedelta(0))
    elapsed_seconds = seconds_between(
        F.min(WINDOW).over(WINDOW_SERIES.in_order()), WINDOW
    )
    formulas = {
        "pf_ratio": F.try_divide("pao2", "fio2"),
        "urine_24h": F.sum("urine").over(trailing_24h_window),
        "los_hours": F.floor(elapsed_seconds / HOUR.total_seconds()),
    }
    derived_df = imputed_df.withColumns(
        {name: formulas[name] for name in settings.calculated if name in formulas}
    )
    scored_df = add_scores(derived_df, _get_enabled_scores(settings), report)
    if settings.columns is None:
        return scored_df
    calculated_columns = scored_df.columns[
        len(PATIENT_WINDOW_KEY) + len(settings.concepts) :
    ]
    return scored_df.select(
        quote_identifiers([*PATIENT_WINDOW_KEY, *settings.columns, *calculated_columns])
    )


def compute_four_hourly_scores(silver_df: DataFrame) -> DataFrame:
    """Aggregate, impute and score silver rows using the four-hour configuration."""
    return score_windows(impute_with_fallbacks(aggregate_windows(silver_df)))


def run_concept_gold(
    lake: Lake,
    settings: ConceptSettings,
    silver_df: DataFrame | None = None,
    save_mode: str = "replace",
) -> GoldRun:
    """Run all stages on ``silver_df`` or the lake's silver table, then save and audit any scores."""
    silver_df = lake.table(SILVER).read() if silver_df is None else silver_df
    report = RunReport()
    imputed_df = impute_with_fallbacks(aggregate_windows(silver_df, settings), settings)
    table = lake.table(TableSpec(settings.output_table, time=WINDOW))
    table.save(score_windows(imputed_df, settings, report), save_mode)
    audit_scores(table.read(), _get_enabled_scores(settings), report)
    return GoldRun(table.read(), report)


def resample_per_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample to four-hour windows aligned to 01:00, by each concept's worst value, mean or sum."""
    return aggregate_windows(build_silver_from_sources(Sources(spark, source_dir)))


def impute_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fully imputed four-hour windows for consumers that cannot handle nulls."""
    imputed_df = impute_with_fallbacks(resample_per_concept(spark, source_dir))
    return imputed_df.select(*PATIENT_WINDOW_KEY, *_COMPLETE)


def preset_4h_cascade(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the full four-hour pipeline on silver and write its scores to a gold table."""
    return gold_concept_settings_run(spark, source_dir, lake_dir, FOUR_HOURLY_SETTINGS)


def gold_concept_settings_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    settings: ConceptSettings | None = None,
) -> DataFrame:
    """Write a gold table from per-concept settings, defaulting to the six-hour configuration.

    If the lake has no silver table, the silver rows are derived directly from the sources.
    """
    settings = settings or parse_settings(read_bundled_config("six_hourly_overview"))
    lake = Lake.at(spark, lake_dir)
    silver_df = (
        None
        if lake.table(SILVER).exists()
        else build_silver_from_sources(Sources(spark, source_dir))
    )
    return run_concept_gold(lake, settings, silver_df).rows


def _in_range(rule: ConceptRule) -> Column:
    if rule.valid_range == "limits":
        return ~F.col("is_outlier")
    return (
        F.col("value").between(*rule.valid_range) if rule.valid_range else F.lit(True)
    )


def _get_enabled_scores(settings: ConceptSettings) -> list[Score]:
    return [_SOFA_ON_MEASURED_PRESSURE] if sofa.SOFA.name in settings.calculated else []
