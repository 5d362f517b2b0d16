import numpy as np
import pytest

from tests.rows import assert_rows
from wardlake.operators import statistics
from wardlake.operators.frames import create_local_df
from wardlake.operators.statistics import Distribution, describe

QUANTILE_LEVELS = {"lowest": 0.0, "q10": 0.1, "median": 0.5, "highest": 1.0}

_random = np.random.default_rng(2)
GROUPS = {
    "both signs": _random.normal(0, 100, 1000),
    "crowded": 1e9 + _random.uniform(0, 0.01, 1001),
    "extreme": [-1e308, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e308],
    "mostly one value": [7.0] * 600 + list(range(400)),
    "far apart": [1.0, 1e6],
    None: [3.0],
}


@pytest.mark.parametrize("limit", [3, 10_000])
def test_quantiles_are_exact_with_and_without_pruning(spark, limit):
    rows = [(name, float(value)) for name, group in GROUPS.items() for value in group]
    df = create_local_df(spark, [*rows, ("crowded", None)], "name string, value double")
    quantiles_df = Distribution(df, ["name"]).quantiles(QUANTILE_LEVELS, limit)
    actual = {row[0]: row[1:] for row in quantiles_df.collect()}
    assert actual == {
        name: pytest.approx(
            np.quantile(group, list(QUANTILE_LEVELS.values())), rel=1e-15, abs=0
        )
        for name, group in GROUPS.items()
    }


def test_pruning_reduces_large_group_to_row_limit(spark, monkeypatch):
    row_counts, original_store = [], statistics.store

    def count_and_store(df):
        row_counts.append(df.count())
        return original_store(df)

    monkeypatch.setattr(statistics, "store", count_and_store)
    df = spark.range(100_001).selectExpr("'all' AS name", "100 + id / 1000 AS value")
    assert_rows(
        Distribution(df, ["name"]).quantiles({"median": 0.5}, 1000), [("all", 150)]
    )
    assert row_counts[0] == 100_001 and row_counts[-1] <= 1000


def test_describe_handles_single_value_and_all_null_columns(spark):
    rows = [(1, 7, None), (3, None, None), (5, None, None)]
    df = create_local_df(spark, rows, "a int, b int, c int")
    assert_rows(
        describe({"t": df}),
        [
            ("t", "a", 3, 3, 2, 1, 2, 3, 4, 5),
            ("t", "b", 1, 7, None, 7, 7, 7, 7, 7),
            ("t", "c", 0, *[None] * 7),
        ],
    )
