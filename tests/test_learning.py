"""Test iterative jobs against NumPy references and evaluate models on held-out patients."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests import hospital
from tests.compare import run_sql
from tests.rows import assert_rows, at, values
from wardlake.clinical.stays_sql import FIRST_DAY_FEATURES
from wardlake.learning import estimates, limits, profiles, prognosis
from wardlake.learning.linear import LinearModel
from wardlake.operators.frames import create_local_df
from wardlake.plans.readings_sql import EVENTS
from wardlake.plans.resampling_sql import DAILY_MEDIANS
from wardlake.plans.sofa import SOFA


def reference_sigma_clip(samples, max_iterations=20):
    inliers = np.array(samples, dtype=float)
    iterations = 0
    while iterations < max_iterations and len(inliers) > 1:
        inlier_mask = abs(inliers - inliers.mean()) <= 4 * inliers.std(ddof=1) + 1e-9
        if inlier_mask.all():
            break
        inliers = inliers[inlier_mask]
        iterations = iterations + 1
    return len(samples), len(inliers), iterations, inliers.min(), inliers.max()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_clipped_limits_match_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = f"SELECT source_table, itemid, list(valuenum) FROM ({EVENTS}) WHERE isfinite(valuenum)"
    items = [
        row.values() for row in run_sql(folder, f"{query} GROUP BY ALL").to_pylist()
    ]
    expected = [
        (table, item, *reference_sigma_clip(samples)) for table, item, samples in items
    ]
    assert_rows(limits.iterative_clipped_limits(spark, folder), expected)


def test_sigma_clip_matches_reference(spark):
    groups = {
        "single": [5],
        "calm": range(50),
        "constant with a slip": [0.1] * 99 + [1e12],
        "never settles": [1, 2] * 50 + [10.0**power for power in range(2, 20, 3)],
    }
    rows = [(name, value) for name, samples in groups.items() for value in samples]
    df = create_local_df(spark, rows, "name string, value double")
    assert_rows(
        limits.iterative_sigma_clip(df, ["name"], 3),
        [(name, *reference_sigma_clip(samples, 3)) for name, samples in groups.items()],
    )


def reference_regression_impute(matrix):
    missing = np.isnan(matrix)
    imputed = np.where(missing, np.nanmean(matrix, axis=0), matrix)
    num_columns = matrix.shape[1]
    for target in list(range(num_columns)) * 5:
        observed = ~missing[:, target]
        design = np.column_stack(
            [np.ones(len(matrix)), np.delete(imputed, target, axis=1)]
        )
        weights = np.linalg.lstsq(
            np.vstack([design[observed], np.eye(num_columns)[1:]]),
            np.concatenate([matrix[observed, target], np.zeros(num_columns - 1)]),
        )[0]
        bounds = matrix[observed, target].min(), matrix[observed, target].max()
        imputed[~observed, target] = np.clip(design[~observed] @ weights, *bounds)
    return imputed


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_regression_imputation_matches_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    organ_columns = list(estimates.ORGAN_VALUES)
    daily_pdf = (
        run_sql(folder, f"{DAILY_MEDIANS} ORDER BY 1, 2")
        .to_pandas()[organ_columns]
        .dropna(how="all")
    )
    imputed_df = estimates.iterative_regression_impute(spark, folder)
    sorted_rows = (
        imputed_df.orderBy("subject_id", "time_window").select(organ_columns).collect()
    )
    np.testing.assert_allclose(
        sorted_rows, reference_regression_impute(daily_pdf.to_numpy())
    )


def test_regression_imputation_skips_all_null_column(spark):
    df = create_local_df(
        spark, [(1, None), (3, None), (None, None)], "a double, b double"
    )
    imputed_df = estimates.impute_by_regression(df, ["a", "b"], sweeps=1)
    assert_rows(imputed_df, [(1, None), (3, None), (2, None)])


def auc(scores, labels):
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_mortality_risk_beats_creatinine_baseline_and_is_calibrated(
    spark, data_dir, lake
):
    input_dir = str(data_dir / "sf0.1")
    stays_pdf = prognosis.learned_mortality_risk(spark, input_dir, lake.root).toPandas()
    features_pdf = run_sql(input_dir, FIRST_DAY_FEATURES).to_pandas()
    assert (
        sorted(stays_pdf.stay_id) == sorted(features_pdf.stay_id)
        and stays_pdf.risk.between(0, 1).all()
    )

    test_pdf = (
        stays_pdf.merge(features_pdf, on="stay_id")
        .query("split == 'test'")
        .dropna(subset="died")
    )
    labels = test_pdf.died.to_numpy()
    risk = test_pdf.risk.to_numpy()
    assert auc(risk, labels) > auc(
        test_pdf.creatinine_max.fillna(-1).to_numpy(), labels
    )
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.07)

    metrics = dict(lake.table("models.mortality_risk_evaluation").read().collect())
    assert metrics["auc"] == pytest.approx(auc(risk, labels))
    assert len(LinearModel.load(lake, "mortality_risk").terms) == len(
        prognosis.MORTALITY_FEATURES
    )


@pytest.mark.parametrize(
    ("train_outcome", "expected"), [(0, 0.0), (1, 1.0), (None, 0.5)]
)
def test_risk_falls_back_to_training_mortality_rate_when_class_is_missing(
    spark, tmp_path, train_outcome, expected
):
    outcomes = {1: train_outcome, 2: train_outcome, 5: 0, 10: 1}
    input_dir = hospital.write(
        tmp_path,
        admissions=[
            {"hadm_id": n, "hospital_expire_flag": died} for n, died in outcomes.items()
        ],
        icustays=[
            {"stay_id": n, "subject_id": n, "hadm_id": n, "intime": at(0)}
            for n in outcomes
        ],
    )
    assert (
        values(prognosis.learned_mortality_risk(spark, input_dir), "risk")
        == [expected] * 4
    )


def test_forecast_beats_persistence_baseline(spark, data_dir, lake):
    forecast_pdf = prognosis.learned_next_day_score(
        spark, str(data_dir / "sf0.1"), lake.root
    ).toPandas()
    test_pdf = forecast_pdf.query("split == 'test'").dropna()
    errors = test_pdf[["predicted", "score_today"]].sub(test_pdf.score_next, axis=0)
    rmse, baseline_rmse = (errors**2).mean() ** 0.5
    assert forecast_pdf.predicted.between(0, 24).all() and rmse < baseline_rmse
    assert dict(
        lake.table("models.next_day_score_evaluation").read().collect()
    ) == pytest.approx(
        {"days": len(test_pdf), "rmse": rmse, "rmse_unchanged": baseline_rmse}
    )


def test_daily_features_do_not_leak_future_data(spark):
    def build_features(*hourly_scores):
        score_schema = ", ".join(
            f"{name} int" for name in (*SOFA.component_columns, SOFA.name)
        )
        rows = [(1, at(hour), *[total] * 7) for hour, total in hourly_scores]
        scores_df = create_local_df(
            spark, rows, f"subject_id int, time_window timestamp_ntz, {score_schema}"
        )
        return prognosis.build_daily_forecast_features(scores_df).orderBy("day_start")

    early_scores = [(1, 3), (5, 2), (30, 4)]
    partial_df = build_features(*early_scores)
    full_df = build_features(*early_scores, (50, 9), (100, 1))
    assert partial_df.drop("score_next").collect() == full_df.drop("score_next").take(2)
    assert values(full_df, "score_next") == [4, 9, None, None]


def test_forecast_falls_back_to_current_score_with_few_examples(spark, odd_dir):
    forecast_df = prognosis.learned_next_day_score(spark, odd_dir)
    assert values(forecast_df, "predicted") == values(forecast_df, "score_today") != []


def test_organ_profile_clustering_cost_is_comparable_to_mllib_kmeans(
    spark, sample_dir, lake
):
    profiles_df = profiles.learned_organ_profiles(spark, sample_dir, lake.root)
    organ_columns = SOFA.component_columns
    patients_pdf = profiles_df.toPandas()
    clusters = patients_pdf.groupby("cluster_no")[organ_columns]
    distances = np.linalg.norm(
        patients_pdf[organ_columns] - clusters.transform("mean"), axis=1
    )
    np.testing.assert_allclose(patients_pdf.distance, distances)

    centroids_pdf = (
        lake.table(profiles.ORGAN_PROFILES_TABLE)
        .read()
        .orderBy("cluster_no")
        .toPandas()
    )
    assert list(centroids_pdf.cluster_no) == [0, 1, 2, 3]
    assert list(centroids_pdf.patient_count) == list(clusters.size())
    np.testing.assert_allclose(centroids_pdf[organ_columns], clusters.mean())

    features_df = profiles_df.select(
        array_to_vector(F.array(*organ_columns)).alias("features")
    )
    best_cost = min(
        KMeans(k=4, seed=seed).fit(features_df).summary.trainingCost
        for seed in range(3)
    )
    assert (distances**2).sum() <= 1.01 * best_cost


@pytest.mark.parametrize(
    "job",
    [
        estimates.iterative_regression_impute,
        prognosis.learned_mortality_risk,
        prognosis.learned_next_day_score,
        profiles.learned_organ_profiles,
    ],
)
def test_learning_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
