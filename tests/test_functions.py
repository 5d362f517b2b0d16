import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import at
from wardlake.functions import bands, numbers, physiology, times
from wardlake.functions.columns import column, is_in_ids
from wardlake.operators.frames import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="double"):
        df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    "name", ["a.b", "[mg/dL]", "`peak`", "${x}", "*", "3007194", "Δ °C"]
)
def test_column_supports_special_characters_in_name(spark, name):
    assert spark.range(7, 8).toDF(name).select(column(name) + 1).first()[0] == 8


def test_is_in_ids_accepts_any_number_of_ids(evaluate):
    assert evaluate(is_in_ids("x", [-1, 2**40]), [-1, 0, 2**40], "bigint") == [
        True,
        False,
        True,
    ]
    assert evaluate(is_in_ids("x", []), [1], "bigint") == [False]


def test_non_finite_values_become_null(evaluate):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite_or_null("x"), inputs) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_decimal_accepts_only_plain_decimals(evaluate):
    valid = {"+5": 5, ".5": 0.5, "5.": 5, "-7e-1": -0.7}
    invalid = [
        "",
        ".",
        " 5",
        "5\n",
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "7,5",
        "９",
        None,
    ]
    parsed = evaluate(numbers.parse_decimal("x"), [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_accepts_only_64_bit_integers(evaluate):
    texts = [str(2**63 - 1), str(2**63), "1.0", "1 "]
    assert evaluate(numbers.parse_integer("x"), texts, "string") == [
        2**63 - 1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("text", "minutes"),
    [("1H", 60), ("30min", 30), ("15T", 15), ("D", 1440), ("1.5 hours", 90)],
)
def test_duration_parses_supported_formats(text, minutes):
    assert times.duration(text) == timedelta(minutes=minutes)


@pytest.mark.parametrize("text", ["", "1", "1M", "soon"])
def test_duration_rejects_unsupported_formats(text):
    with pytest.raises(ValueError):
        times.duration(text)


def test_parse_wall_clock_returns_null_for_invalid_timestamps(evaluate):
    texts = [
        "2024-03-10 02:30:00",
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-3-1 1:0:0",
    ]
    assert evaluate(times.parse_wall_clock("x"), texts, "string") == [
        at(2.5),
        None,
        None,
        None,
    ]


def test_window_start_ignores_session_time_zone_and_supports_pre_epoch_times(evaluate):
    start = times.window_start("x", 4 * times.HOUR, 2 * times.HOUR)
    inputs = [at(1.99), at(2), at(2.5), datetime(1969, 12, 31, 21), None]
    expected = [at(-2), at(2), at(2), datetime(1969, 12, 31, 18)]
    assert evaluate(start, inputs, "timestamp_ntz") == expected


def test_interval_ending_at_midnight_excludes_end_date(evaluate):
    last_date = times.last_date_in_interval(
        times.timestamp_ntz_literal("2024-03-10 12:00"), "x"
    )
    start_date = date(2024, 3, 10)
    next_date = date(2024, 3, 11)
    end_times = [at(24), at(24.01), at(-30), None]
    assert evaluate(last_date, end_times, "timestamp_ntz") == [
        start_date,
        next_date,
        start_date,
        start_date,
    ]


def test_threshold_comparisons_tolerate_floating_point_error(evaluate):
    inputs = [1.2 - 1e-8, 1.2 - 1e-12, 1.2 + 1e-12, 1.2 + 1e-8]
    assert evaluate(bands.above("x", 1.2), inputs) == [False, False, False, True]
    assert evaluate(bands.at_least("x", 1.2), inputs) == [False, True, True, True]
    assert evaluate(bands.below("x", 1.2), inputs) == [True, False, False, False]
    assert evaluate(bands.at_most("x", 1.2), inputs) == [True, True, True, False]


def test_last_matching_threshold_takes_precedence(evaluate):
    points = bands.score_by_thresholds(
        F.col("x"), bands.below, (90, 110, 70), (1, 5, 2, 9)
    )
    assert evaluate(points, [120, 100, 80, 60, None]) == [1, 2, 2, 9, 1]


def test_risk_categories(evaluate):
    expected = ["Low risk", "Medium risk", "Medium risk", "High risk", None]
    assert evaluate(bands.risk_category("x"), [5, 6, 9, 10, None]) == expected


def test_pf_ratio_defaults_to_room_air_for_invalid_fio2(evaluate):
    ratios = evaluate(physiology.pf_ratio(F.lit(84.0), "x"), [0.5, 0, -1, None])
    assert ratios == pytest.approx([168, 400, 400, 400])


def test_pao2_from_spo2_inverts_dissociation_curve(evaluate):
    pressures = [27, 60, 100]
    saturations = [100 / (23400 / (p**3 + 150 * p) + 1) for p in pressures]
    assert evaluate(physiology.pao2_from_spo2("x"), saturations) == pytest.approx(
        pressures
    )
    assert evaluate(physiology.pao2_from_spo2("x"), [0, 100, 101, None]) == [None] * 4
