import pytest

from tests.rows import assert_rows, at, values
from wardlake.functions.times import HOUR
from wardlake.operators.frames import create_local_df
from wardlake.operators.impute import fill_grid, impute
from wardlake.operators.series import Series

SCHEMA = "patient bigint, time timestamp_ntz, x double"
VALUES_WITH_NULLS = [None, 1, None, 2, 9, None]


@pytest.fixture
def rows(spark):
    """Return two patients: one with a null ID and some null values, one with only null values."""
    null_id_rows = [
        (None, at(hour), value) for hour, value in enumerate(VALUES_WITH_NULLS)
    ]
    return create_local_df(spark, [*null_id_rows, (2, at(3.5), None)], SCHEMA)


@pytest.mark.parametrize("windowed", [True, False])
@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("locf", [None, 1, 1, 2, 9, 9, None]),
        ("last", [None, 1, 1, 2, 9, 9, None]),
        ("nocb", [1, 1, 2, 2, 9, None, None]),
        ("mean", [4, 1, 4, 2, 9, 4, None]),
        ("median", [2, 1, 2, 2, 9, 2, None]),
        ("zero", [0, 1, 0, 2, 9, 0, 0]),
        ("constant", [7, 1, 7, 2, 9, 7, 7]),
    ],
)
def test_imputation_does_not_leak_across_series(rows, method, expected, windowed):
    series = Series(("patient",), "time", windowed=windowed)
    assert (
        values(impute(rows, series, ["x"], method, 7), "x", "patient", "time")
        == expected
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [("locf", 2), ("last", 2), ("nocb", 9), ("mean", 4), ("median", 2)],
)
def test_imputation_without_keys_uses_whole_table(rows, method, expected):
    imputed_df = impute(rows, Series((), "time"), ["x"], method)
    assert values(imputed_df.where("patient = 2"), "x") == [expected]


@pytest.mark.parametrize(("method", "expected"), [("locf", 1), ("last", 5)])
def test_only_last_method_uses_later_row_with_same_timestamp(spark, method, expected):
    tied_rows = [(1, at(1), 1, 0), (1, at(2), None, 1), (1, at(2), 5, 2)]
    df = create_local_df(spark, tied_rows, f"{SCHEMA}, entry int")
    imputed_df = impute(df, Series(("patient",), "time", ("entry",)), ["x"], method)
    assert values(imputed_df, "x", "entry") == [1, expected, 5]


def test_unknown_imputation_method_raises(rows):
    with pytest.raises(ValueError, match="Unknown imputation method"):
        impute(rows, Series((), "time"), ["x"], "guess")


def test_fill_grid_forward_fills_each_column_independently(spark):
    observed_rows = [(1, at(0), 1, None), (1, at(1), None, 2), (1, at(1000), 3, None)]
    df = create_local_df(spark, observed_rows, f"{SCHEMA}, y double")
    grid_df = fill_grid(
        df, Series(("patient",), "time", windowed=True), ["x", "y"], HOUR, 2 * HOUR
    )
    filled_rows = [(1, at(1), 1, 2), (1, at(2), 1, 2), (1, at(3), None, 2)]
    assert_rows(grid_df, [observed_rows[0], *filled_rows, observed_rows[2]])
