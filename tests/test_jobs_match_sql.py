"""Compare each job with its reference SQL query on sample, edge-case and empty datasets."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from wardlake.learning import estimates
from wardlake.plans import (
    resampling,
    resampling_sql,
)


@pytest.mark.parametrize(
    ("name", "wrong"),
    [
        ("sbp", "sbp + 1e-5"),
        ("sbp", "coalesce(sbp, double('NaN'))"),
        ("sbp", "float(sbp)"),
        ("charttime", "charttime + INTERVAL 1 SECOND"),
    ],
)
def test_sql_comparison_detects_column_mismatch(spark, odd_dir, name, wrong):
    corrupted_df = resampling.pivot_wide(spark, odd_dir).withColumn(name, F.expr(wrong))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, odd_dir, resampling_sql.READINGS_BY_TIMESTAMP)
