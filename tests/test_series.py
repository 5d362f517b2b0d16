"""Test the chunked time series operators against pure Python reference implementations."""

import random
from itertools import groupby

import pytest

from tests.rows import assert_rows, at
from wardlake.functions.times import HOUR
from wardlake.operators.frames import create_local_df
from wardlake.operators.series import (
    Series,
    carry,
    carry_as_of,
    forward_fill_with_max_age,
    add_row_numbers,
)

SCHEMA = "patient bigint, time timestamp_ntz, entry int, `a.b` double"
PER_PATIENT = Series(("patient",), "time", ("entry",))
WHOLE_TABLE = Series((), "time", ("entry",))

_random_choice = random.Random(1).choice
ROWS = [
    (
        _random_choice([1, 1, 2, None]),
        at(3 * _random_choice(range(90))),
        entry,
        _random_choice([None] * 8 + [-entry, entry]),
    )
    for entry in range(500)
]


@pytest.fixture
def rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return create_local_df(spark, ROWS, SCHEMA)


def iter_series(series, backward=False):
    def get_partition_key(row):
        return str(row[0]) if series.keys else ""

    for _, group in groupby(sorted(ROWS, key=get_partition_key), get_partition_key):
        yield sorted(group, key=lambda row: row[1:3], reverse=backward)


@pytest.mark.parametrize("series", [PER_PATIENT, WHOLE_TABLE])
@pytest.mark.parametrize("backward", [False, True])
def test_carry_fills_forward_and_backward(rows, series, backward):
    expected = []
    for group in iter_series(series, backward):
        last_value = None
        for *row_key, value in group:
            last_value = last_value if value is None else value
            expected.append((*row_key, last_value))
    assert_rows(carry(rows, series, ["a.b"], backward=backward), expected)


def test_carry_as_of_includes_rows_with_same_timestamp(rows):
    expected = []
    for patient, time, entry, value in ROWS:
        candidates = [
            (t, v)
            for p, t, _, v in ROWS
            if p == patient and t <= time and v is not None
        ]
        latest_value = max(candidates, default=(None, None))[1]
        expected.append(
            (patient, time, entry, latest_value if value is None else value)
        )
    assert_rows(carry_as_of(rows, PER_PATIENT, ["a.b"]), expected)


@pytest.mark.parametrize("hours", [6, 51])
def test_forward_fill_expires_values_after_max_age(rows, hours):
    expected = []
    for group in iter_series(PER_PATIENT):
        last_observation = None
        for patient, time, entry, value in group:
            last_observation = last_observation if value is None else (value, time)
            is_fresh = last_observation and time - last_observation[1] <= hours * HOUR
            expected.append(
                (
                    patient,
                    time,
                    entry,
                    *(last_observation if is_fresh else (None, None)),
                )
            )
    assert_rows(
        forward_fill_with_max_age(
            rows, PER_PATIENT, "a.b", hours * HOUR, time_as="seen"
        ),
        expected,
    )


@pytest.mark.parametrize("series", [PER_PATIENT, WHOLE_TABLE])
def test_add_row_numbers(rows, series):
    expected = [
        (*row, n) for group in iter_series(series) for n, row in enumerate(group, 1)
    ]
    assert_rows(add_row_numbers(rows, series, "n"), expected)


def test_ordered_window_raises_for_unbounded_series():
    with pytest.raises(ValueError, match="resampled"):
        PER_PATIENT.in_order()
