"""Configurable wide-format gold pipeline: pivot, resample, impute, derive and score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from wardlake.functions.columns import quote_identifiers, column, quoted
from wardlake.functions.numbers import finite_or_null
from wardlake.functions.times import duration
from wardlake.operators.formulas import Formula, apply_formulas
from wardlake.operators.impute import impute
from wardlake.operators.report import RunReport
from wardlake.operators.reshape import WINDOW, pivot, resample
from wardlake.operators.scores import add_scores, audit_scores
from wardlake.operators.series import Series
from wardlake.plans.readings import PATIENT_TIME_KEY, PATIENT_WINDOW_KEY
from wardlake.plans.settings import Aggregation, GoldSettings, Imputation, Pivot, Stages
from wardlake.plans.silver import build_silver_from_sources
from wardlake.session import split_oversized_partitions, store_dense
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import ID, LOAD_NO, TableSpec

WIDE_GOLD = TableSpec(
    GoldSettings.output_table,
    key=PATIENT_WINDOW_KEY,
    time=WINDOW,
    file_order=PATIENT_WINDOW_KEY,
)

MEAN_PRESSURE = Formula("map_calc", "(sbp + 2 * dbp) / 3", ("sbp", "dbp"))
SHOCK_INDEX = Formula("shock_index", "heart_rate / sbp", ("heart_rate", "sbp"))

HALF_HOURLY_CIRCULATION = GoldSettings(
    input_query="""
        SELECT subject_id, charttime, concept_name, value
        FROM standardized_parameters
        WHERE concept_name IN ('heart_rate', 'sbp', 'dbp')
          AND NOT is_outlier AND is_error IS NOT TRUE""",
    output_table="gold.circulation_half_hourly",
    stages=Stages(impute_missing_values=False, calculate_clinical_scores=False),
    pivot=Pivot(columns=("heart_rate", "sbp", "dbp")),
    aggregation=Aggregation("30min", "mean"),
    formulas=(MEAN_PRESSURE, SHOCK_INDEX),
)

_TEXT_TIME_COLUMNS = ("charttime", WINDOW, "timestamp")

# With windows shorter than this, a series may have too many rows for a single task.
_SHORTEST_BOUNDING_WINDOW = timedelta(minutes=5)


class GoldRun(NamedTuple):
    """The output DataFrame of a gold run and its report on formulas and score components."""

    rows: DataFrame
    report: RunReport


def run_gold(
    lake: Lake,
    settings: GoldSettings,
    rows: DataFrame | None = None,
    *,
    views: Mapping[str, DataFrame] | None = None,
    save_mode: str | None = None,
) -> GoldRun:
    """Run the gold job on ``rows``, defaulting to the configured input query or table.

    The query can reference lake tables, ``views`` and the Spark catalog. If ``save_mode`` is set,
    the result is written to the configured output table and that table's contents are returned.
    Runs that compute scores also audit the score inputs and totals. Warnings are logged and added
    to the report, but do not modify the data.
    """
    if rows is None and settings.input_query:
        rows = lake.sql(settings.input_query, views)
    if rows is None:
        rows = lake.table(settings.input_table).read()
    elif settings.stages.pivot_data:
        rows = split_oversized_partitions(
            rows, _get_pivot_input_columns(rows, settings.pivot)
        )
    run = build_gold(rows, settings)
    if save_mode or settings.active_scores:
        return publish_gold(lake, settings, run, save_mode)
    return run


def publish_gold(
    lake: Lake, settings: GoldSettings, run: GoldRun, mode: str | None
) -> GoldRun:
    """Materialize a run once, to its output table or a scratch directory, and audit its scores."""
    run_df = output_df = (
        run.rows if mode in ("fail", "replace") else store_dense(run.rows)
    )
    if mode:
        table = lake.table(_output_spec(settings, output_df))
        table.save(output_df, mode, known_unique=True)
        output_df = table.read()
    audit_scores(
        run_df if mode == "append" else output_df, settings.active_scores, run.report
    )
    return GoldRun(output_df, run.report)


def build_gold(rows: DataFrame, settings: GoldSettings) -> GoldRun:
    """Apply the enabled stages.

    The first timestamp column is used as the time column. The keys are the remaining pivot index
    columns or, if pivoting is disabled, the columns ending in ``_id``. The other numeric columns
    are the measures.
    """
    return _apply_post_pivot_stages(_pivot_to_wide(rows, settings), settings)


def build_gold_variants(
    rows: DataFrame, variants: Mapping[str, GoldSettings]
) -> dict[str, GoldRun]:
    """Build several variants from the same input, materializing each shared pivot only once."""
    pivot_configs = [
        (variant.stages.pivot_data, variant.pivot) for variant in variants.values()
    ]
    pivot_cache, runs = {}, {}
    for pivot_config, (name, settings) in zip(
        pivot_configs, variants.items(), strict=True
    ):
        cache_key = pivot_configs.index(pivot_config)
        if cache_key not in pivot_cache:
            wide_df = _pivot_to_wide(rows, settings)
            pivot_cache[cache_key] = (
                store_dense(wide_df)
                if pivot_configs.count(pivot_config) > 1
                else wide_df
            )
        runs[name] = _apply_post_pivot_stages(pivot_cache[cache_key], settings)
    return runs


def gold_configured_run(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the half-hourly heart rate, blood pressure and shock index table.

    The input comes from a SQL query. Imputation and scoring are disabled.
    """
    views = {
        "standardized_parameters": build_silver_from_sources(Sources(spark, source_dir))
    }
    lake = Lake.at(spark, lake_dir)
    return run_gold(
        lake, HALF_HOURLY_CIRCULATION, views=views, save_mode="replace"
    ).rows


def _output_spec(settings: GoldSettings, gold_df: DataFrame) -> TableSpec:
    """Return the output spec. ``WIDE_GOLD`` keeps its key only at patient and window grain."""
    stages = settings.stages
    index_cols = tuple(settings.pivot.index_cols)
    has_patient_window_grain = (
        stages.pivot_data and stages.aggregate_data and index_cols == PATIENT_TIME_KEY
    )
    if has_patient_window_grain and settings.output_table == WIDE_GOLD.name:
        return WIDE_GOLD
    return TableSpec(settings.output_table, time=_find_time_column(gold_df))


def _get_pivot_input_columns(rows: DataFrame, pivot_config: Pivot) -> list[str]:
    """Return the quoted names of the columns that ``_pivot_to_wide`` reads."""
    names = (
        *pivot_config.index_cols,
        pivot_config.pivot_col,
        pivot_config.value_col,
        _find_time_column(rows),
    )
    required_cols = {name.casefold() for name in names}
    return quote_identifiers(
        [name for name in rows.columns if name.casefold() in required_cols]
    )


def _pivot_to_wide(rows: DataFrame, settings: GoldSettings) -> DataFrame:
    rows = _parse_time_column(rows)
    pivot_config = settings.pivot
    if not settings.stages.pivot_data:
        return rows
    return pivot(
        rows,
        pivot_config.index_cols,
        pivot_config.columns,
        by=pivot_config.pivot_col,
        value=pivot_config.value_col,
    )


def _apply_post_pivot_stages(rows: DataFrame, settings: GoldSettings) -> GoldRun:
    report = RunReport(settings.strict)
    stages = settings.stages
    time_col = _find_time_column(rows)
    if stages.pivot_data:
        keys = [name for name in settings.pivot.index_cols if name != time_col]
        measures = rows.columns[len(keys) + 1 :]
    else:
        keys = [name for name in rows.columns if name.endswith("_id")]
        measures = _get_measure_columns(rows)
        rows = rows.withColumns(
            {name: finite_or_null(column(name).cast("double")) for name in measures}
        )

    series = Series(tuple(keys), time_col)
    if stages.aggregate_data:
        aggregation = settings.aggregation
        window_length = duration(aggregation.time_window)
        offset = duration(aggregation.window_offset)
        rows = resample(
            rows, keys, time_col, measures, window_length, aggregation.method, offset
        )
        series = Series(
            tuple(keys), WINDOW, windowed=window_length >= _SHORTEST_BOUNDING_WINDOW
        )
    if stages.impute_missing_values:
        rows = _apply_imputation(rows, series, measures, settings.imputation, report)
    if stages.calculate_derived_parameters:
        rows = apply_formulas(rows, settings.formulas, report)
    if stages.calculate_clinical_scores:
        needs_two_passes = any(score.ignore_empty for score in settings.scores)
        rows = add_scores(
            store_dense(rows) if needs_two_passes else rows, settings.scores, report
        )
    return GoldRun(rows, report)


def _apply_imputation(
    rows: DataFrame,
    grain: Series,
    measures: Sequence[str],
    how: Imputation,
    report: RunReport,
) -> DataFrame:
    def build_series(keys: Sequence[str]) -> Series:
        """Group by ``keys``, using the remaining keys as tiebreakers for equal timestamps."""
        tiebreakers = tuple(name for name in grain.keys if name not in keys)
        return Series(
            tuple(keys),
            grain.time,
            tiebreakers,
            windowed=grain.windowed and not tiebreakers,
        )

    group_cols = [name for name in how.group_by if name in rows.columns]
    for name in sorted(set(how.group_by) - set(group_cols)):
        report.skip(f"grouping by {name}", "no such column")
    steps = [(build_series(group_cols), how.method)]
    if how.cohort_method:
        steps.append((build_series(()), how.cohort_method))

    impute_cols = [name for name in measures if name not in group_cols]
    for series, method in steps:
        needs_two_passes = not series.windowed and method in ("mean", "median")
        rows = store_dense(rows) if needs_two_passes else rows
        rows = impute(rows, series, impute_cols, method, how.constant_value)
    return rows


def _get_timestamp_columns(rows: DataFrame) -> list[str]:
    timestamp_types = (TimestampNTZType, TimestampType)
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, timestamp_types)
    ]


def _find_time_column(rows: DataFrame) -> str:
    candidates = _get_timestamp_columns(rows) + [
        name for name in _TEXT_TIME_COLUMNS if name in rows.columns
    ]
    if not candidates:
        raise ValueError(
            f"The gold job needs a time column, but got only {rows.columns}"
        )
    return candidates[0]


def _parse_time_column(rows: DataFrame) -> DataFrame:
    """Cast a string time column to timestamp. Invalid values fail the job instead of becoming null."""
    if _get_timestamp_columns(rows):
        return rows
    time_col = _find_time_column(rows)
    parse_error = F.raise_error(
        F.concat(F.lit(f"{time_col} is not a time: "), quoted(time_col))
    )
    error_if_not_null = F.when(F.isnotnull(quoted(time_col)), parse_error)
    return rows.withColumn(
        time_col,
        F.coalesce(column(time_col).try_cast("timestamp_ntz"), error_if_not_null),
    )


def _get_measure_columns(rows: DataFrame) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (ID, LOAD_NO)
        and not field.name.endswith(("_id", "itemid"))
    ]
