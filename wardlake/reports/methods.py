"""Sensitivity of the scores to the time window, aggregation and imputation method."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.concepts import SOFA_INPUTS
from wardlake.functions.bands import risk_category
from wardlake.functions.columns import quote_identifiers, column
from wardlake.functions.numbers import snap_to_zero
from wardlake.operators.frames import create_local_df, union_with_labels
from wardlake.operators.impute import impute
from wardlake.operators.reshape import WINDOW
from wardlake.operators.series import Series
from wardlake.operators.statistics import describe
from wardlake.plans.gold_wide import build_gold_variants, publish_gold
from wardlake.plans.presets import COMPARED_METHODS, DAILY_MEDIAN, HOURLY_LOCF
from wardlake.plans.readings import (
    PATIENT_WINDOW_KEY,
    WINDOW_SERIES,
    compute_long_hourly_means,
    load_readings,
)
from wardlake.plans.settings import GoldSettings
from wardlake.plans.silver import silver_clean
from wardlake.plans.sofa import (
    SOFA,
    compute_hourly_inputs,
    score_imputed_hours,
    score_hours,
)
from wardlake.session import run_concurrently
from wardlake.sources.csv_files import export_csv
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake

MAX_SOFA_SCORE = 24
GRID_STEPS_PER_POINT = 4


def compare(
    lake: Lake,
    silver_df: DataFrame,
    methods: Mapping[str, GoldSettings],
    save: bool = False,
) -> DataFrame:
    """Run each of ``methods`` on ``silver_df`` and summarize its total and component scores.

    Each method's gold rows are exported as CSV under its name. If ``save`` is set, they are also
    written to its output table.
    """
    runs = build_gold_variants(silver_df, methods)

    def publish(name: str) -> DataFrame:
        settings = methods[name]
        gold_df, report = publish_gold(
            lake, settings, runs[name], "replace" if save else None
        )
        export_csv(gold_df, lake.export_path(name))
        return gold_df.select(
            quote_identifiers(
                [*(score.name for score in settings.scores), *report.used]
            )
        )

    score_dfs = run_concurrently(
        lake.spark, [partial(publish, name) for name in methods]
    )
    return describe(dict(zip(methods, score_dfs, strict=True)), "method")


def compare_methods(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare the score statistics of three configurations that run on the same cleaned rows."""
    return compare(
        Lake.at(spark, lake_dir), silver_clean(spark, source_dir), COMPARED_METHODS
    )


def compute_score_frequencies(
    silver_df: DataFrame, methods: Mapping[str, GoldSettings]
) -> DataFrame:
    """Compute the ``frequency`` of each observed total ``score`` per ``method``."""
    totals_by_method = {
        name: run.rows.select(F.col(SOFA.name).alias("score"))
        for name, run in build_gold_variants(silver_df, methods).items()
    }
    grouped = union_with_labels(totals_by_method, "method").groupBy("method", "score")
    return grouped.agg(F.count("score").alias("frequency")).where(
        F.col("frequency") > 0
    )


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and share of each total score from 0 to 24, per method."""
    bins_df = create_local_df(
        spark,
        [
            (method, score)
            for method in COMPARED_METHODS
            for score in range(MAX_SOFA_SCORE + 1)
        ],
        "method string, score int",
    )
    frequencies_df = compute_score_frequencies(
        silver_clean(spark, source_dir), COMPARED_METHODS
    )
    share = F.try_divide(
        "frequency", F.sum("frequency").over(Window.partitionBy("method"))
    )
    return (
        bins_df.join(frequencies_df, bins_df.columns, "left")
        .fillna(0)
        .withColumn("share", share)
    )


def score_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each method's total scores.

    The estimate uses Scott's rule for the bandwidth and is computed from at most 25 frequencies
    per method. Methods with only one distinct total are omitted.
    """
    score = F.col("score")
    frequency = F.col("frequency")
    method_window = Window.partitionBy("method")
    n = F.sum(frequency).over(method_window)
    frequencies_df = compute_score_frequencies(
        silver_clean(spark, source_dir), COMPARED_METHODS
    ).withColumns(
        {
            "weight": frequency / n,
            "mean": F.sum(score * frequency).over(method_window) / n,
        }
    )
    variance = F.try_divide(
        F.sum(frequency * (score - F.col("mean")) ** 2).over(method_window), n - 1
    )
    grid = F.sequence(F.lit(0), F.lit(MAX_SOFA_SCORE * GRID_STEPS_PER_POINT))
    z = (F.col("x") - score) / F.col("bandwidth")
    kernel = F.exp(-z * z / 2) / (F.col("bandwidth") * math.sqrt(math.tau))
    return (
        frequencies_df.withColumn("bandwidth", F.sqrt(variance) * n**-0.2)
        .where(F.col("bandwidth") > 0)
        .withColumn("grid_no", F.explode(grid))
        .withColumn("x", F.col("grid_no") / GRID_STEPS_PER_POINT)
        .groupBy("method", "grid_no", "x", "bandwidth")
        .agg(snap_to_zero(F.sum(F.col("weight") * kernel), 1e-12).alias("density"))
    )


def align_timelines(
    gold_dfs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two gold tables on patient and window, prefixing ``columns`` by table label.

    Additional key columns, such as the stay ID, are passed through unchanged.
    """
    prefixed_dfs = [
        gold_df.select(
            *(
                name
                for name in gold_df.columns
                if name.endswith("_id") or name == WINDOW
            ),
            *(column(name).alias(f"{label}_{name}") for name in columns),
        )
        for label, gold_df in gold_dfs.items()
    ]
    left_df, right_df = prefixed_dfs
    joined_df = left_df.join(right_df, list(PATIENT_WINDOW_KEY), "full")
    value_cols = [f"{label}_{name}" for label in gold_dfs for name in columns]
    key_cols = [name for name in joined_df.columns if name not in value_cols]
    return joined_df.select(quote_identifiers([*key_cols, *value_cols]))


def compare_timelines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align hourly forward-fill and daily-median results; daily rows are timestamped at midnight."""
    methods = {"hourly": HOURLY_LOCF, "daily": DAILY_MEDIAN}
    runs = build_gold_variants(silver_clean(spark, source_dir), methods)
    gold_dfs = {name: run.rows for name, run in runs.items()}
    return align_timelines(
        gold_dfs, ["sofa_score", "sofa_score_cns", "gcs_total", "map_calc"]
    )


def imputation_risk_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate hourly risk categories under forward-fill and patient-median imputation.

    Both scores are computed sequentially on the same row to avoid a join.
    """
    hourly_df = compute_hourly_inputs(Sources(spark, source_dir)).withColumn(
        "observed", F.struct(*SOFA_INPUTS)
    )
    locf_scored_df = score_hours(hourly_df, keep=["observed"]).select(
        *PATIENT_WINDOW_KEY, "observed.*", F.col(SOFA.name).alias("carried_score")
    )
    scores_df = score_imputed_hours(
        impute(locf_scored_df, WINDOW_SERIES, SOFA_INPUTS, "median"),
        keep=["carried_score"],
    )
    return scores_df.groupBy(
        risk_category("carried_score").alias("category_locf"),
        risk_category(SOFA.name).alias("category_median"),
    ).agg(
        F.count("*").alias("hour_count"),
        F.count_distinct("subject_id").alias("patient_count"),
        F.avg(F.col(SOFA.name) - F.col("carried_score")).alias("mean_difference"),
    )


def imputation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the leave-one-out error on hourly values, per concept and imputation method."""
    hourly_df = compute_long_hourly_means(load_readings(Sources(spark, source_dir)))
    series = Series(("subject_id", "concept_name"), WINDOW, windowed=True)
    value = F.col("value")
    ordered_window = series.in_order()
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    estimates = {
        "locf": F.lag(value).over(ordered_window),
        "nocb": F.lead(value).over(ordered_window),
        "mean": F.try_divide(
            F.sum(value).over(full_window) - value, F.count(value).over(full_window) - 1
        ),
    }
    errors_df = hourly_df.select(
        "concept_name",
        *((estimate - value).alias(name) for name, estimate in estimates.items()),
    ).unpivot("concept_name", list(estimates), "method", "error")
    return (
        errors_df.dropna()
        .groupBy("concept_name", "method")
        .agg(
            F.count("*").alias("n"),
            snap_to_zero(F.avg(F.abs("error"))).alias("mae"),
            snap_to_zero(F.sqrt(F.avg(F.col("error") * F.col("error")))).alias("rmse"),
        )
    )
