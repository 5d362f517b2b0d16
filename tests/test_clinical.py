"""Test clinical rules against hand-calculated results."""

from tests import hospital
from tests.hospital import make_event
from tests.rows import assert_rows, at, values
from wardlake.clinical.bedside import fluid_balance_daily, pf_ratio_asof
from wardlake.clinical.organ_failure import find_score_rises, sofa_daily_full
from wardlake.clinical.sepsis import label_sepsis
from wardlake.operators.frames import create_local_df
from wardlake.reports.score_checks import get_high_scores, get_longest_timeline


def totals(spark, *rows):
    schema = "subject_id bigint, time_window timestamp_ntz, sofa_score int"
    return create_local_df(
        spark,
        [(subject_id, at(hour), score) for subject_id, hour, score in rows],
        schema,
    )


def test_only_retrospective_label_uses_future_suspected_infection(spark):
    scores_df = totals(
        spark, (1, 1, 2), (1, 5, 4), (1, 29, 4), (1, 33, 3), (2, 1, 0), (2, 5, 9)
    )
    suspicions_df = create_local_df(
        spark, [(1, at(20))], "subject_id bigint, charttime timestamp_ntz"
    )
    labels_df = label_sepsis(scores_df, suspicions_df)
    order_by = ("subject_id", "time_window")

    assert (
        values(labels_df, "sepsis_prospective", *order_by)
        == [False, False, True] + [False] * 3
    )
    assert (
        values(labels_df, "sepsis_retrospective", *order_by)
        == [False, True, True] + [False] * 3
    )


def test_score_rise_is_reported_once_with_24_hour_lookback(spark):
    scores_df = totals(spark, (1, 0, 1), (1, 24, 3), (1, 25, 6), (2, 0, 1), (2, 25, 9))
    assert_rows(find_score_rises(scores_df), [(1, at(24), 3, 1, 2)])


def test_fio2_is_carried_forward_four_hours_across_midnight(spark, tmp_path):
    pao2_events = [make_event("pao2", hour, 105) for hour in (21, 26, 26.01)]
    source_dir = hospital.write(
        tmp_path, chartevents=[make_event("fio2", 22, 0.5)], labevents=pao2_events
    )
    assert values(pf_ratio_asof(spark, source_dir), "pf_ratio", "charttime") == [
        500,
        210,
        500,
    ]


def test_infusion_is_prorated_across_days_and_deduplicated(spark, tmp_path):
    infusion = make_event(
        "dopamine", 0, None, starttime=at(18), endtime=at(48), amount=3, amountuom=" L"
    )
    urine = make_event("urine", 20, None, value=600, valueuom="mL")
    source_dir = hospital.write(
        tmp_path, inputevents=[infusion, infusion], outputevents=[urine]
    )
    expected = [(1, at(0), 600, 600, 0), (1, at(24), 2400, 0, 2400)]
    assert_rows(fluid_balance_daily(spark, source_dir), expected)


def test_vasopressors_and_full_day_of_low_urine_output_raise_daily_sofa(
    spark, tmp_path
):
    noon_hours = (12, 36, 60)
    dose = {"rate": 0.1, "rateuom": "mcg/kg/min"}
    source_dir = hospital.write(
        tmp_path,
        chartevents=[make_event("gcs_total", hour, 15) for hour in noon_hours],
        inputevents=[
            make_event("epinephrine", 0, None, starttime=at(23), endtime=at(48), **dose)
        ],
        outputevents=[
            make_event("urine", hour, None, value=150) for hour in noon_hours
        ],
    )
    assert values(sofa_daily_full(spark, source_dir), "sofa_score", "day_start") == [
        3,
        7,
        0,
    ]


def test_high_score_examples_include_total_count(spark):
    scores_df = totals(spark, (2, 0, 16), (1, 1, 20), (1, 0, 15), (3, 0, 17))
    assert_rows(
        get_high_scores(scores_df, examples=2),
        [(1, 1, at(1), 20, 3), (2, 2, at(0), 16, 3)],
    )


def test_longest_timeline_is_sorted_and_breaks_ties_by_smallest_id(spark):
    scores_df = totals(spark, (3, 0, 0), (3, 1, 0), (2, 9, 5), (2, 4, 6), (1, 0, 0))
    assert get_longest_timeline(scores_df).collect() == [
        (1, 2, at(4), 6),
        (2, 2, at(9), 5),
    ]
