"""Imputation of missing values from the same patient's other measurements."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.bands import DECIMALS
from wardlake.functions.columns import column, quoted
from wardlake.functions.times import DAY
from wardlake.learning.linear import LinearModel, Term
from wardlake.operators.impute import fill_with_constants
from wardlake.operators.reshape import resample
from wardlake.plans.readings import (
    PATIENT_KEY,
    pivot_by_timestamp,
    compute_hourly_means,
    load_readings,
)
from wardlake.session import materialize
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

ORGAN_VALUES = ("gcs_total", "platelets", "bilirubin", "creatinine")
OXYGEN_CURVE_TABLE = TableSpec("models.pao2_from_spo2")


def impute_by_regression(
    df: DataFrame, columns: Sequence[str], sweeps: int = 5, l2_penalty: float = 1.0
) -> DataFrame:
    """Impute nulls in each of ``columns`` using ridge regression on the others.

    Nulls are initialized to the column mean. Each sweep refits the columns in turn on the rows
    where they were observed, and clips the estimates to the observed range. An all-null column
    stays null. Each fit takes a single pass, which computes a covariance matrix.
    """
    observed_flags = {name: f"_observed_{index}" for index, name in enumerate(columns)}
    df = materialize(
        df.withColumns(
            {flag: F.isnotnull(quoted(name)) for name, flag in observed_flags.items()}
        )
    )
    summaries = df.agg(
        *(
            F.array(F.avg(name), F.min(name), F.max(name))
            for name in map(quoted, columns)
        )
    ).first()
    column_stats = {
        name: stats
        for name, stats in zip(columns, summaries, strict=True)
        if None not in stats
    }
    df = fill_with_constants(
        df, {name: mean for name, (mean, _, _) in column_stats.items()}
    )

    for sweep in range(sweeps):
        df = materialize(df) if sweep else df
        for name, (_, min_value, max_value) in column_stats.items():
            features = [feature for feature in column_stats if feature != name]
            model = _fit_ridge(
                df.where(observed_flags[name]), features, name, l2_penalty
            )
            estimate = F.least(
                F.greatest(model.response(), F.lit(min_value)), F.lit(max_value)
            )
            imputed = F.when(F.col(observed_flags[name]), column(name)).otherwise(
                estimate
            )
            df = df.withColumn(name, imputed)
    return df.drop(*observed_flags.values())


def iterative_regression_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily medians of four organ function markers, imputing each from the other three."""
    pivoted_df = pivot_by_timestamp(
        load_readings(Sources(spark, source_dir), ORGAN_VALUES), ORGAN_VALUES
    )
    daily_df = resample(
        pivoted_df, PATIENT_KEY, "charttime", ORGAN_VALUES, DAY, "median"
    )
    return impute_by_regression(daily_df, ORGAN_VALUES)


def learned_pao2_from_spo2(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic regression of PaO2 on SpO2.

    Each hour with both values is one training pair. The model is fitted on the mean PaO2 per
    integer SpO2 level, weighted by pair count, which gives the same curve as fitting the pairs.
    """
    concepts = ["spo2", "pao2"]
    pairs_df = compute_hourly_means(
        load_readings(Sources(spark, source_dir), concepts), concepts
    ).dropna()
    levels_df = materialize(
        pairs_df.groupBy(F.floor(F.round("spo2", DECIMALS)).alias("spo2_level"))
        .agg(F.count("*").alias("pair_count"), F.avg("pao2").alias("mean_pao2"))
        .withColumn("level", F.col("spo2_level").cast("double"))
    )
    model = IsotonicRegression(
        featuresCol="level",
        labelCol="mean_pao2",
        weightCol="pair_count",
        predictionCol="fitted_pao2",
    ).fit(levels_df)
    table = Lake.at(spark, lake_dir).table(OXYGEN_CURVE_TABLE)
    table.replace(model.transform(levels_df).drop("level"))
    return table.read()


def _fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, l2_penalty: float
) -> LinearModel:
    """Fit a ridge regression on unstandardized columns. The intercept is not penalized."""
    names = [quoted(name) for name in (*features, target)]
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    count, means, covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in names)})",
        f"array({', '.join(f'covar_pop({names[i]}, {names[j]})' for i, j in index_pairs)})",
    ).first()
    scatter = np.zeros((len(names), len(names)))
    for (i, j), covariance in zip(index_pairs, covariances, strict=True):
        scatter[i, j] = scatter[j, i] = count * covariance
    weights = np.linalg.solve(
        scatter[:-1, :-1] + l2_penalty * np.eye(len(features)), scatter[:-1, -1]
    )
    terms = [
        Term(name, weight)
        for name, weight in zip(names, weights.tolist(), strict=False)
    ]
    return LinearModel(float(means[-1] - weights @ means[:-1]), terms)
