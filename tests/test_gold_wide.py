"""Test the configurable gold pipeline and its presets against hand-calculated results."""

import json
import math
from dataclasses import replace

import pytest

from tests import hospital
from tests.hospital import make_event
from tests.rows import assert_rows, at, values
from wardlake import GoldSettings, run_gold
from wardlake.operators.frames import create_local_df
from wardlake.operators.report import UnusableSetting
from wardlake.plans import presets, sofa
from wardlake.plans.gold_wide import build_gold
from wardlake.plans.settings import Aggregation, Imputation, Pivot, Stages
from wardlake.plans.silver import silver_clean
from wardlake.reports.methods import compare
from wardlake.sources.csv_files import read_export

# Values for three patients: healthy, at the scoring thresholds, and critically ill.
BEDSIDE_VALUES = {
    "sbp": (120, 90, 80),
    "dbp": (70, 60, 40),
    "mean_bp": (85, 70, 55),
    "gcs_total": (15, 14, 9),
}
LAB_VALUES = {
    "pao2": (95, 90, 40),
    "platelets": (250, 150, 40),
    "bilirubin": (0.8, 1.2, 7),
    "creatinine": (0.9, 2, 4),
}


@pytest.fixture(scope="module")
def three_patients(tmp_path_factory):
    def make_events(readings):
        return [
            make_event(name, 8, v, p)
            for name in readings
            for p, v in enumerate(readings[name], 1)
        ]

    input_dir = tmp_path_factory.mktemp("three")
    return hospital.write(
        input_dir,
        chartevents=make_events(BEDSIDE_VALUES),
        labevents=make_events(LAB_VALUES),
    )


@pytest.fixture
def long_rows(spark):
    return create_local_df(
        spark,
        [
            (1, 10, at(0), "a.b", 1),
            (1, 10, at(0.5), "a.b", 3),
            (1, 11, at(30), "c", 7),
            (2, 20, at(0), "c", 9),
        ],
        "subject_id long, stay_id long, charttime timestamp_ntz, concept_name string, value double",
    )


@pytest.mark.parametrize(
    ("job", "total", "expected"),
    [
        (sofa.sofa_hourly, "sofa_score", [0, 4, 17]),
        (presets.preset_default, "sofa_score", [0, 2, 14]),
        (presets.preset_hourly_locf, "sofa_score", [0, 1, 14]),
        (presets.preset_daily_median, "sofa_score", [0, 0, 2]),
        (presets.preset_daily_last, "sofa_score", [21, 17, 0]),
    ],
)
def test_sofa_totals_for_three_patients(spark, three_patients, job, total, expected):
    assert values(job(spark, three_patients), total, "subject_id") == expected


def test_preset_reports_skipped_steps_and_raises_in_strict_mode(spark, three_patients):
    silver_df = silver_clean(spark, three_patients)
    report = build_gold(silver_df, presets.HOURLY_LOCF).report
    assert list(report.skipped) == ["sofa_score_cardiovascular"]
    report = build_gold(silver_df, presets.DAILY_MEDIAN).report
    assert "pf_ratio" in report.skipped and list(report.used) == ["sofa_score_cns"]
    with pytest.raises(UnusableSetting):
        build_gold(silver_df, replace(presets.HOURLY_LOCF, strict=True))


def test_compare_exports_and_saves_each_method(spark, lake, three_patients):
    compare(
        lake, silver_clean(spark, three_patients), presets.COMPARED_METHODS, save=True
    )
    for name, method in presets.COMPARED_METHODS.items():
        saved_df = lake.table(method.output_table).read()
        assert saved_df.count() == 3
        assert_rows(
            read_export(spark, lake.export_path(name), saved_df.schema),
            saved_df.collect(),
        )


def test_input_precedence_is_dataframe_then_query_then_table(lake, long_rows):
    lake.table("silver.events").replace(long_rows)
    table_settings = GoldSettings(input_table="silver.events")
    query_settings = replace(
        table_settings, input_query="SELECT * FROM events WHERE subject_id = 2"
    )

    all_rows = [(1, at(0), 2, None), (1, at(30), 2, 7), (2, at(0), None, 9)]
    assert_rows(run_gold(lake, table_settings).rows, all_rows)
    assert_rows(run_gold(lake, query_settings).rows, [(2, at(0), 9)])
    assert lake.table_names() == ["silver.events"]
    run_gold(lake, query_settings, long_rows, save_mode="fail")
    assert_rows(lake.table("gold.gold_parameters").read(), all_rows)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {"stages": Stages(aggregate_data=False)},
            [
                (1, at(0), 1, None),
                (1, at(0.5), 3, None),
                (1, at(30), 3, 7),
                (2, at(0), None, 9),
            ],
        ),
        (
            {
                "aggregation": Aggregation("1d", "max", "15min"),
                "imputation": Imputation("zero"),
            },
            [
                (1, at(-23.75), 1, 0),
                (1, at(0.25), 3, 0),
                (1, at(24.25), 0, 7),
                (2, at(-23.75), 0, 9),
            ],
        ),
        (
            {
                "imputation": Imputation(
                    group_by=["subject_id", "absent"], cohort_method="median"
                )
            },
            [(1, at(0), 2, 8), (1, at(30), 2, 7), (2, at(0), 2, 9)],
        ),
        (
            {"pivot": Pivot(["subject_id", "stay_id", "charttime"], columns=["a.b"])},
            [(1, 10, at(0), 2), (1, 11, at(30), 2), (2, 20, at(0), None)],
        ),
    ],
)
def test_build_gold_applies_setting_overrides(long_rows, changes, expected):
    assert_rows(build_gold(long_rows, GoldSettings(**changes)).rows, expected)


def test_parses_string_timestamps_in_wide_input(spark):
    def build_from_wide_rows(*rows):
        schema = "subject_id int, charttime string, tidal double, note string"
        wide_df = create_local_df(spark, rows, schema)
        return build_gold(wide_df, GoldSettings(stages=Stages(pivot_data=False))).rows

    gold_df = build_from_wide_rows(
        (1, "2024-03-10 02:30", 5, "x"), (1, "2024-03-10 03:00", math.nan, "y")
    )
    assert_rows(gold_df, [(1, at(2), 5), (1, at(3), 5)])
    with pytest.raises(Exception, match="not a time: noon"):
        build_from_wide_rows((1, "noon", 5, "x")).collect()


def test_unknown_grouping_column_is_reported_as_skipped(long_rows):
    misspelled_settings = GoldSettings(imputation=Imputation(group_by=["subject"]))
    assert list(build_gold(long_rows, misspelled_settings).report.skipped) == [
        "grouping by subject"
    ]


def test_missing_time_column_raises(long_rows):
    with pytest.raises(ValueError, match="time column"):
        build_gold(long_rows.drop("charttime"), GoldSettings())
