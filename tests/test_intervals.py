"""Test the interval and episode operators against brute-force reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_rows, at
from wardlake.functions.times import HOUR
from wardlake.operators.episodes import find_episodes, merge_episodes
from wardlake.operators.frames import create_local_df
from wardlake.operators.intervals import aggregate_spans, find_covering_intervals
from wardlake.operators.series import Series

SERIES = Series(("patient",), "time")


@pytest.mark.parametrize("include_start", [True, False])
@pytest.mark.parametrize("include_end", [True, False])
def test_aggregate_spans(spark, include_start, include_end):
    rng = random.Random(3)
    points = [
        (p, h, rng.randrange(99)) for p in (1, 2) for h in rng.sample(range(40), 20)
    ]
    spans = [(patient, hour) for patient in (1, 3) for hour in range(-5, 45)]

    expected = []
    for patient, start in spans:
        hours = range(start + (not include_start), start + 4 + include_end)
        span_values = [
            value for p, hour, value in points if p == patient and hour in hours
        ]
        aggregates = (
            (sum(span_values), min(span_values)) if span_values else (None, None)
        )
        expected.append((patient, at(start), *aggregates))

    actual_df = aggregate_spans(
        create_local_df(
            spark, [(p, at(h)) for p, h in spans], "patient int, start timestamp_ntz"
        ),
        create_local_df(
            spark,
            [(p, at(h), value, value) for p, h, value in points],
            "patient int, time timestamp_ntz, total bigint, lowest bigint",
        ),
        SERIES,
        {"total": F.sum, "lowest": F.min},
        start=F.col("start"),
        length=4 * HOUR,
        include_start=include_start,
        include_end=include_end,
    )
    assert_rows(actual_df, expected)


def test_finds_nested_overlapping_and_open_ended_covering_intervals(spark):
    random_choice = random.Random(4).choice
    intervals = [(2, 1000, None, at(9)), (2, 1001, at(150), None)]
    for rank in range(300):
        start = random_choice(range(200))
        patient, end = random_choice([1] * 9 + [2]), start + random_choice(
            [-1, 0, 1, 3, 90]
        )
        intervals.append((patient, rank, at(start), at(end)))
    points = [
        (patient, at(hour / 2)) for patient in (1, 2, 3) for hour in range(-4, 600)
    ]

    expected = []
    for patient, time in points:
        ranks = [
            rank
            for p, rank, start, end in intervals
            if p == patient and start and start <= time and (end is None or time < end)
        ]
        expected.append((patient, time, len(ranks), max(ranks, default=None)))

    actual_df = find_covering_intervals(
        create_local_df(
            spark, [*points, *points, (1, None)], "patient int, time timestamp_ntz"
        ),
        create_local_df(
            spark, intervals, "patient int, rank int, a timestamp_ntz, z timestamp_ntz"
        ),
        SERIES,
        start="a",
        end="z",
        rank=F.col("rank"),
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("max_gap", [2, 30])
def test_finds_episodes_within_and_across_days(spark, max_gap):
    rng = random.Random(5)
    points = [(1, hour, True) for hour in range(100)] + [
        (patient, hour, rng.random() < 0.8)
        for patient, count in [(2, 300), (3, 40)]
        for hour in sorted(rng.sample(range(480), count))
    ]

    expected, previous = [], (None, None, False)
    for patient, hour, is_low in points:
        if (
            is_low
            and previous[2]
            and previous[0] == patient
            and hour - previous[1] <= max_gap
        ):
            expected[-1][2:] = at(hour), expected[-1][3] + 1
        elif is_low:
            expected.append([patient, at(hour), at(hour), 1])
        previous = patient, hour, is_low

    df = create_local_df(
        spark,
        [(patient, at(hour), is_low, 1) for patient, hour, is_low in points],
        "patient int, time timestamp_ntz, low boolean, n int",
    )
    assert_rows(
        find_episodes(df, SERIES, F.col("low"), max_gap * HOUR, {"n": F.sum}), expected
    )


def test_merge_episodes_handles_nested_episodes(spark):
    episodes_df = create_local_df(
        spark,
        [
            (1, at(start), at(end), 1)
            for start, end in [(0, 50), (1, 2), (52, 53), (55.5, 56)]
        ],
        "patient int, start_time timestamp_ntz, end_time timestamp_ntz, n int",
    )
    merged_df = merge_episodes(episodes_df, ["patient"], 2 * HOUR, {"n": F.sum})
    assert_rows(merged_df, [(1, at(0), at(53), 3), (1, at(55.5), at(56), 1)])
