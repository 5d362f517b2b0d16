import math

import pytest

from tests.rows import assert_rows, at
from wardlake.functions.times import HOUR
from wardlake.operators import reshape
from wardlake.operators.frames import create_local_df
from wardlake.operators.reshape import get_column_labels, pivot, resample, unpivot

INDEX = ["subject_id", "charttime"]


def make_long_df(spark, *rows):
    schema = (
        "subject_id bigint, charttime timestamp_ntz, concept_name string, value double"
    )
    return create_local_df(spark, rows, schema)


def test_pivot_averages_duplicates_and_drops_invalid_rows(spark):
    long_df = make_long_df(
        spark,
        *[(1, at(0), "a", value) for value in (10, 10, 40, math.nan)],
        (1, at(1), "a", None),
        (None, at(0), "a", 5),
        (1, None, "a", 5),
        (1, at(2), None, 5),
    )
    assert_rows(pivot(long_df, INDEX, ["a", "b"]), [(1, at(0), 20, None)])


@pytest.mark.parametrize(
    ("method", "expected"), [("mean", 37.5), ("median", 37.5), ("min", 15), ("max", 60)]
)
def test_values_with_same_timestamp_are_averaged_before_resampling(
    spark, method, expected
):
    long_df = make_long_df(
        spark,
        (1, at(8), "a", 10),
        (1, at(8), "a", 20),
        (1, at(8.5), "a", 60),
        (1, at(11), "a", 1),
    )
    hourly_df = resample(
        pivot(long_df, INDEX), ["subject_id"], "charttime", ["a"], HOUR, method
    )
    assert_rows(hourly_df, [(1, at(8), expected), (1, at(11), 1)])


@pytest.mark.parametrize("few", [0, 100])
def test_inferred_labels_round_trip_through_storage_and_unpivot(
    spark, lake, monkeypatch, few
):
    monkeypatch.setattr(reshape, "MAX_FILTERED_CELLS", few)
    labels = [
        "Rate",
        "rate",
        "rate (2)",
        "a.b",
        "`x`",
        "",
        "SUBJECT_ID",
        "${x}",
        "lake_month",
    ]
    rows = [(1, at(0), label, float(i)) for i, label in enumerate(labels)]
    table = lake.table("gold.wide")
    table.replace(pivot(make_long_df(spark, *rows), INDEX))

    assert sorted(get_column_labels(table.read(), INDEX).values()) == sorted(labels)
    assert_rows(unpivot(table.read(), INDEX), rows)


def test_pivot_supports_high_cardinality_labels(spark):
    rows = [
        (n % 2, at(0), f"c{n:04d}", n + offset)
        for n in range(5100)
        for offset in (-1, 1)
    ]
    long_df = make_long_df(spark, *rows)
    even_row, odd_row = sorted(
        pivot(long_df, INDEX, methods={"c0001": "max"}).collect()
    )
    assert even_row[2:] == tuple(None if n % 2 else n for n in range(5100))
    assert odd_row[:6] == (1, at(0), None, 2, None, 3)


def test_unknown_aggregate_raises(spark):
    with pytest.raises(ValueError, match="Unknown aggregate"):
        resample(
            make_long_df(spark), ["subject_id"], "charttime", ["value"], HOUR, "mode"
        )
