"""Test sketch-based estimates against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from wardlake.plans.readings_sql import EVENTS
from wardlake.reports import sketches


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_within_rank_error_bounds(spark, folder):
    events_pdf = run_sql(
        folder, f"SELECT * FROM ({EVENTS}) WHERE isfinite(valuenum)"
    ).to_pandas()
    values_by_item = dict(list(events_pdf.groupby(["source_table", "itemid"]).valuenum))
    approx_rows = sketches.approx_item_quantiles(spark, folder).collect()

    assert sorted(row[:2] for row in approx_rows) == sorted(values_by_item)
    for row in approx_rows:
        samples = values_by_item[row[:2]].to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(samples),
            min(samples),
            max(samples),
        )
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile_level in sketches.PERCENTILES.items():
            assert np.sum(samples < row[name]) <= (quantile_level + 0.002) * row.n + 1
            assert np.sum(samples <= row[name]) >= (quantile_level - 0.002) * row.n - 1


def test_patient_estimates_are_within_tolerance_after_rerun(spark, folder, lake):
    exact_rows = run_sql(
        folder,
        f"""SELECT target_concept_name, coalesce(month, 'all'), count(*), count(DISTINCT subject_id)
        FROM (SELECT *, strftime(charttime, '%Y-%m') AS month FROM ({EVENTS}))
        JOIN parameter_mapping ON source_itemid = itemid
        WHERE month IS NOT NULL GROUP BY target_concept_name, ROLLUP (month)""",
    ).to_pylist()
    sketches.approx_patient_coverage(spark, folder, lake.root)
    approx_rows = sketches.approx_patient_coverage(spark, folder, lake.root).collect()

    assert {row[:3]: row.patient_estimate for row in approx_rows} == {
        (name, period, row_count): pytest.approx(patient_count, rel=0.05, abs=2)
        for name, period, row_count, patient_count in (
            row.values() for row in exact_rows
        )
    }


def test_sketches_stay_small_and_accurate_for_many_patients(spark):
    events_df = spark.range(600_000).selectExpr(
        "id % 400000 AS subject_id",
        "'sbp' AS concept_name",
        "make_timestamp_ntz(2024, 1, 1 + id % 3, 0, 0, 0) AS charttime",
    )
    daily_df = sketches.build_daily_sketches(events_df)
    assert all(len(row.patients) < 17_000 for row in daily_df.collect())
    assert sketches.merge_sketches(daily_df).first().patient_estimate == pytest.approx(
        4e5, rel=0.05
    )


def test_estimate_is_independent_of_sketch_merge_order(spark):
    events_df = spark.range(30_000).selectExpr(
        "id % 3000 AS subject_id",
        "'sbp' AS concept_name",
        "make_timestamp_ntz(2024, 1, 1 + id % 31, 0, 0, 0) AS charttime",
    )
    daily_df = sketches.build_daily_sketches(events_df)
    reordered_dfs = (daily_df.orderBy(F.rand(seed)).coalesce(1) for seed in range(3))
    assert (
        len(
            {
                sketches.merge_sketches(df).first().patient_estimate
                for df in reordered_dfs
            }
        )
        == 1
    )
