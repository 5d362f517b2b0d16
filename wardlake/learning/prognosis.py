"""Prediction models for in-hospital mortality and the next-day SOFA score."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.clinical.organ_failure import DAYS, PATIENT_DAY
from wardlake.clinical.stays import build_first_day_features, get_mortality_outcomes
from wardlake.functions.times import DAY, start_of_day
from wardlake.learning.linear import (
    TEST,
    TRAIN,
    LinearModel,
    Term,
    patient_split,
    save_evaluation,
)
from wardlake.operators.reshape import WINDOW
from wardlake.plans.sofa import SOFA, compute_hourly_scores
from wardlake.session import materialize
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake

MORTALITY_MODEL = "mortality_risk"
FORECAST_MODEL = "next_day_score"

# Laboratory values are skewed, so they are log-transformed.
MORTALITY_FEATURES = {
    "age": "anchor_age",
    "male": "int(gender = 'M')",
    "heart_rate": "heart_rate_max",
    "sbp": "sbp_min",
    "mean_bp": "mean_bp_min",
    "spo2": "spo2_min",
    "gcs_total": "gcs_total_min",
    "log_pao2": "ln(pao2_min)",
    "log_platelets": "ln(platelets_min)",
    "log_bilirubin": "ln(bilirubin_max)",
    "log_creatinine": "ln(creatinine_max)",
    "log_readings": "log1p(reading_count)",
}

MIN_FORECAST_EXAMPLES = 50


def fit_mortality(stays_df: DataFrame) -> LinearModel:
    """Fit a logistic model of ``died``. With only one class, it predicts the observed rate."""
    mortality_rate = stays_df.agg(F.avg("died")).first()[0]
    fallback_log_odds = {None: 0.0, 0.0: -math.inf, 1.0: math.inf}
    if mortality_rate in fallback_log_odds:
        return LinearModel(fallback_log_odds[mortality_rate])
    estimator = LogisticRegression(regParam=0.02, tol=1e-4)
    return LinearModel.fit(estimator, stays_df, list(MORTALITY_FEATURES), "died")


def learned_mortality_risk(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train an in-hospital mortality model on first-day ICU features, and score every stay.

    Only labelled stays in the train split are used for fitting. The model is saved with its AUC
    and calibration on the labelled test stays.
    """
    sources = Sources(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    stays_df = materialize(
        build_first_day_features(sources)
        .join(get_mortality_outcomes(sources), "hadm_id", "left")
        .select(
            "stay_id",
            "subject_id",
            patient_split().alias("split"),
            "died",
            *(
                F.expr(f"double({expr}) AS {name}")
                for name, expr in MORTALITY_FEATURES.items()
            ),
        )
    )
    model = fit_mortality(_filter_labelled_split(stays_df, TRAIN, "died"))
    model.save(lake, MORTALITY_MODEL)
    scored_df = stays_df.withColumn("risk", 1 / (1 + F.exp(-model.response()))).drop(
        *MORTALITY_FEATURES
    )

    test_df = _filter_labelled_split(scored_df, TEST, "died")
    metrics = _compute_metrics(
        test_df, stays=F.count("*"), death_rate=F.avg("died"), mean_risk=F.avg("risk")
    )
    if 0 < (metrics["death_rate"] or 0) < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", labelCol="died", numBins=0
        )
        metrics["auc"] = evaluator.evaluate(test_df)
    save_evaluation(lake, MORTALITY_MODEL, metrics)
    return scored_df


def build_daily_forecast_features(scores_df: DataFrame) -> DataFrame:
    """Build SOFA features as of the end of each patient-day, with ``score_next`` as the label."""
    total_score = F.col(SOFA.name)
    score_today = F.col("score_today")
    daily_df = scores_df.groupBy(
        "subject_id", start_of_day(WINDOW).alias("day_start")
    ).agg(
        F.max(total_score).alias("score_today"),
        F.min(total_score).alias("lowest"),
        F.avg(total_score).alias("mean"),
        F.count("*").alias("hours"),
        F.hour(F.max(WINDOW)).alias("last_hour"),
        *(
            F.max_by(name, WINDOW).alias(f"last_{name}")
            for name in SOFA.component_columns
        ),
    )
    cumulative_window = DAYS.in_order().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.withColumns(
        {
            "yesterday": F.coalesce(
                F.max(score_today).over(DAYS.within(-DAY, -DAY)), score_today
            ),
            "highest_so_far": F.max(score_today).over(cumulative_window),
            "first_day": (F.count("*").over(cumulative_window) == 1).cast("int"),
            "score_next": F.max(score_today).over(DAYS.within(DAY, DAY)),
        }
    )


def learned_next_day_score(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Forecast each patient's worst SOFA score for the next day from their score history.

    With too few training examples, the forecast falls back to today's score. The model is saved
    with its test RMSE and that of a no-change baseline.
    """
    lake = Lake.at(spark, lake_dir)
    features_df = build_daily_forecast_features(
        compute_hourly_scores(Sources(spark, source_dir))
    )
    features = [
        name for name in features_df.columns if name not in (*PATIENT_DAY, "score_next")
    ]
    daily_df = materialize(features_df.withColumn("split", patient_split()))

    train_df = _filter_labelled_split(daily_df, TRAIN, "score_next")
    if train_df.count() < MIN_FORECAST_EXAMPLES:
        model = LinearModel(0.0, [Term("score_today", 1.0)])
    else:
        estimator = LinearRegression(regParam=0.01, solver="normal")
        model = LinearModel.fit(estimator, train_df, features, "score_next")
    model.save(lake, FORECAST_MODEL)
    predicted = F.least(
        F.greatest(model.response(), F.lit(0.0)), F.lit(float(SOFA.cap))
    )
    scored_df = daily_df.select(
        *PATIENT_DAY, "split", "score_today", "score_next", predicted.alias("predicted")
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("score_next")) ** 2))

    metrics = _compute_metrics(
        _filter_labelled_split(scored_df, TEST, "score_next"),
        days=F.count("*"),
        rmse=rmse("predicted"),
        rmse_unchanged=rmse("score_today"),
    )
    save_evaluation(lake, FORECAST_MODEL, metrics)
    return scored_df


def _filter_labelled_split(df: DataFrame, split: str, label: str) -> DataFrame:
    return df.where((F.col("split") == split) & F.isnotnull(label))


def _compute_metrics(df: DataFrame, **metrics: Column) -> dict[str, float | None]:
    agg_exprs = (metric.cast("double").alias(name) for name, metric in metrics.items())
    return df.agg(*agg_exprs).first().asDict()
