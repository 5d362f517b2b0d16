"""Test jobs on small synthetic patient datasets against hand-calculated results."""

import math
import statistics

import pytest

from tests import hospital
from tests.hospital import FAHRENHEIT_ITEM, UNKNOWN_ITEM, make_event
from tests.rows import assert_rows, at, values
from wardlake.clinical import bedside, organ_failure, sepsis, stays
from wardlake.clinical.provenance import sofa_provenance
from wardlake.clinical.ventilation import VENTILATOR_ITEMS, ventilator_oxygenation
from wardlake.plans import cascade
from wardlake.reports import layer_checks, methods, score_checks, source_checks


@pytest.fixture(scope="module")
def four_windows(tmp_path_factory):
    """Write events for the windows starting at hours -3, 1, 21 and 25."""
    chart_events = [
        make_event("mean_bp", 0.999, 60),
        *(make_event("mean_bp", 1, value) for value in (60, 60, 90)),
        make_event("spo2", 0, 100),
        make_event("spo2", 2, 50),
        *(
            make_event(component, 2, 3)
            for component in ("gcs_eye", "gcs_verbal", "gcs_motor")
        ),
        make_event("gcs_eye", 21, 1),
        make_event("vent_status", 0, 0),
        make_event("vent_mode", 25, 0),
        make_event("sbp", 10, 251),
    ]
    lab_events = [
        make_event("sodium", 21, 90),
        *(make_event("platelets", 25, n) for n in (4, 99, 160)),
    ]
    volumes = [(0, 100), (1, 20), (1, 20), (25, 3)]
    urine_events = [
        make_event("urine", hour, None, value=volume) for hour, volume in volumes
    ]
    source_dir = tmp_path_factory.mktemp("cascade")
    return hospital.write(
        source_dir,
        chartevents=chart_events,
        labevents=lab_events,
        outputevents=urine_events,
    )


@pytest.fixture(scope="module")
def three_hours(tmp_path_factory):
    """Write GCS totals that score 0, 2 and 2 under strict SOFA thresholds; the median scores 2."""
    gcs_events = [
        make_event("gcs_total", hour, total)
        for hour, total in [(0, 15), (1, 9), (5, 10)]
    ]
    return hospital.write(tmp_path_factory.mktemp("methods"), chartevents=gcs_events)


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    """Write nine chart events covering the different reasons a row is dropped or retained."""
    lookups = hospital.make_lookup_tables()
    lookups["d_items"] += [
        {"itemid": 1},
        {"itemid": 2, "label": "x", "in_extract": True},
    ]
    temperatures = [(104, "°F"), (104, "°F"), (104, "°f")]
    events = [
        *(
            make_event("sbp", 0, 100, itemid=item_id)
            for item_id in (UNKNOWN_ITEM, 1, 2)
        ),
        make_event("gcs_total", 0, 2, valueuom="u" * 51),
        make_event("sbp", 0, math.nan, hadm_id=None),
        *(
            make_event("sbp", 0, n, itemid=FAHRENHEIT_ITEM, valueuom=unit)
            for n, unit in temperatures
        ),
        make_event("temperature", 0, 36, patient=2),
    ]
    return hospital.write(
        tmp_path_factory.mktemp("untidy"),
        chartevents=events,
        patients=[{"subject_id": 1}],
        admissions=[
            {"hadm_id": 10, "subject_id": 1, "admittime": at(1), "dischtime": at(0)}
        ],
        **lookups,
    )


def test_constraint_violations(spark, untidy):
    report = source_checks.build_source_constraint_report(spark, untidy).collect()
    assert len(report) == 31
    assert {tuple(row) for row in report if row.violations} == {
        ("chartevents", "repeated_key", 9, 2),
        ("chartevents", "unknown_patient", 9, 1),
        ("chartevents", "unknown_admission", 9, 1),
        ("chartevents", "unknown_item", 9, 1),
        ("chartevents", "unit_too_long", 9, 1),
        ("admissions", "ends_before_start", 1, 1),
    }


def test_attrition_assigns_one_outcome_per_source_row(spark, untidy):
    drop_reasons = (
        "unknown_item",
        "not_selected",
        "rejected",
        "unmapped",
        "no_number",
        "outlier",
    )
    assert_rows(
        layer_checks.layer_attrition(spark, untidy).drop("source_table"),
        [*((outcome, 1, 1) for outcome in drop_reasons), ("kept", 3, 2)],
    )


def test_coverage_counts_only_plausible_rows(spark, untidy):
    coverage = layer_checks.concept_coverage(spark, untidy).collect()
    assert len(coverage) == 19
    assert [row for row in coverage if row.row_count] == [
        ("vitals", "temperature", True, 3, 2)
    ]


def test_unit_profile_reports_misspelled_unit_separately(spark, untidy):
    assert_rows(
        layer_checks.concept_unit_profile(spark, untidy).drop(
            "concept_name", "source_itemid"
        ),
        [
            ("°C", 2, 0, 40, 40, 40, 0.5),
            ("°f", 1, 1, 104, 104, 104, 0.25),
            (None, 1, 0, 36, 36, 36, 0.25),
        ],
    )


def test_audit_warns_on_out_of_range_gcs_total(spark, untidy):
    audit_df = score_checks.audit_plausibility(spark, untidy).where("status <> 'empty'")
    assert_rows(audit_df, [("gcs_total", 1, 2, 1, "warning")])


def test_first_day_uses_event_time_for_features_and_hourly_windows_for_risk(
    spark, tmp_path
):
    gcs_totals = [(0.25, 3), (0.5, 14), (24.25, 12), (24.5, 5)]
    ids = {"subject_id": 1, "hadm_id": 10}
    source_dir = hospital.write(
        tmp_path,
        chartevents=[
            make_event("gcs_total", hour, total) for hour, total in gcs_totals
        ],
        labevents=[make_event("platelets", 0, 60), make_event("platelets", 24, 10)],
        admissions=[{**ids, "admittime": at(0), "hospital_expire_flag": 1}],
        icustays=[
            {**ids, "stay_id": 4},
            {**ids, "stay_id": 5, "intime": at(0.5), "first_careunit": "N"},
        ],
    )
    features_df = stays.stay_first_day_features(spark, source_dir)
    actual_df = features_df.select(
        "stay_id", "gcs_total_min", "platelets_min", "reading_count"
    )
    assert_rows(actual_df, [(5, 12, 10, 3)])
    # Only the first hour counts: its mean GCS total of 8.5 scores 3 and its platelets score 2.
    assert_rows(
        stays.mortality_by_risk(spark, source_dir),
        [("ward", "N", "Low risk", 1, 1, 1, 5), ("all", None, "Low risk", 1, 1, 1, 5)],
    )


def test_handles_infusion_spanning_a_thousand_years(spark, tmp_path):
    days = 365_243
    dose = {"amount": days, "amountuom": "mL", "rate": 1, "rateuom": "mcg/kg/min"}
    infusion = make_event(
        "dopamine", 0, None, starttime=at(0), endtime=at(24 * days), **dose
    )
    source_dir = hospital.write(
        tmp_path, inputevents=[infusion], chartevents=[make_event("sbp", 48, 120)]
    )
    assert values(organ_failure.sofa_daily_full(spark, source_dir), "sofa_score") == [2]
    balance_df = bedside.fluid_balance_daily(spark, source_dir)
    assert balance_df.where("round(intake_ml, 6) = 1").count() == days


def test_suspected_infection_matches_dose_from_24h_before_to_72h_after_culture(
    spark, tmp_path
):
    def make_orders(*hours):
        return [
            {"subject_id": n, "charttime": at(hour)} for n, hour in enumerate(hours)
        ]

    doses = make_orders(72, 72.1, -24, -24.1, 0)
    cultures = make_orders(0, 0, 0, 0, 0)
    source_dir = hospital.write(
        tmp_path, antibiotic_doses=doses * 2, culture_orders=cultures
    )
    expected = [(0, at(0), at(72)), (2, at(-24), at(0)), (4, at(0), at(0))]
    assert_rows(sepsis.suspected_infections(spark, source_dir), expected)


def test_resampling_offsets_windows_by_one_hour_and_keeps_only_sodium_outliers(
    spark, four_windows
):
    resampled_df = cascade.resample_per_concept(spark, four_windows)
    assert_rows(
        resampled_df.select(
            "time_window", "mean_bp", "sodium", "platelets", "urine", "ventilation"
        ),
        [
            (at(-3), 60, None, None, 100, 0),
            (at(1), 70, None, None, 40, 0),
            (at(21), None, 90, None, None, 0),
            (at(25), None, None, 99, 3, 1),
        ],
    )


def test_imputation_estimates_before_forward_fill_and_skips_full_saturation(
    spark, four_windows
):
    imputed_pdf = (
        cascade.impute_cascade(spark, four_windows)
        .toPandas()
        .sort_values("time_window")
    )
    assert imputed_pdf.pao2.tolist() == pytest.approx(
        [90, 26.857, 26.857, 26.857], abs=1e-3
    )
    assert imputed_pdf.gcs_total.tolist() == [15, 9, 9, 9]
    assert imputed_pdf.urine.tolist() == [100, 40, 0, 3]


def test_rolling_urine_total_excludes_24h_boundary(spark, four_windows):
    scores_df = cascade.preset_4h_cascade(spark, four_windows)
    assert_rows(
        scores_df.select("los_hours", "urine_24h", "sofa_score"),
        [(0, 100, 2), (4, 140, 3 + 3), (24, 40, 3 + 3), (28, 3, 3 + 3 + 2)],
    )


def test_applies_per_concept_rules_from_settings_file(spark, four_windows):
    assert_rows(
        cascade.gold_concept_settings_run(spark, four_windows),
        [
            (1, at(-4), 80, 60, 100, 15, None, 140, 0),
            (1, at(20), 80, 60, None, 15, None, 3, 0),
        ],
    )


def test_histogram(spark, three_hours):
    bins = methods.score_histogram(spark, three_hours).collect()
    assert len(bins) == 75
    assert {tuple(row) for row in bins if row.frequency} == {
        ("hourly_locf", 0, 1, 1 / 3),
        ("hourly_locf", 2, 2, 2 / 3),
        ("daily_median", 2, 1, 1),
        ("daily_last", 17, 1, 1),
    }


def test_score_density_requires_nonzero_variance(spark, three_hours):
    curve = methods.score_density(spark, three_hours).orderBy("x").collect()
    bandwidth = statistics.stdev([0, 2, 2]) * 3**-0.2
    kernels = [statistics.NormalDist(total, bandwidth) for total in (0, 2, 2)]
    assert {row.method for row in curve} == {"hourly_locf"}
    expected = [
        sum(kernel.pdf(step / 4) for kernel in kernels) / 3 for step in range(97)
    ]
    assert [row.density for row in curve] == pytest.approx(expected, abs=1e-12)


def test_daily_scores_join_hourly_timeline_at_midnight(spark, three_hours):
    comparison_df = methods.compare_timelines(spark, three_hours)
    assert_rows(
        comparison_df.select(
            "time_window", "hourly_sofa_score", "daily_sofa_score", "daily_gcs_total"
        ),
        [(at(0), 0, 2, 10), (at(1), 2, None, None), (at(5), 2, None, None)],
    )


def test_backtest_errors(spark, three_hours):
    assert_rows(
        methods.imputation_backtest(spark, three_hours),
        [
            ("gcs_total", "locf", 2, 3.5, math.sqrt(18.5)),
            ("gcs_total", "nocb", 2, 3.5, math.sqrt(18.5)),
            ("gcs_total", "mean", 3, (5.5 + 3.5 + 2) / 3, math.sqrt(15.5)),
        ],
    )


def test_median_imputation_changes_risk_category_before_first_lab_results(
    spark, tmp_path
):
    events = [
        make_event("gcs_total", 0, 15),
        make_event("platelets", 1, 10),
        make_event("bilirubin", 1, 2),
    ]
    assert_rows(
        methods.imputation_risk_agreement(
            spark, hospital.write(tmp_path, chartevents=events)
        ),
        [("Low risk", "Medium risk", 1, 1, 6), ("Medium risk", "Medium risk", 1, 1, 0)],
    )


def test_sofa_component_age_uses_oldest_input(spark, tmp_path):
    events = [
        make_event("fio2", 0, 0.5),
        make_event("fio2", 0, 0.5),
        make_event("sbp", 0, 90),
    ]
    events += [
        make_event("pao2", 3, 90),
        make_event("fio2", 7, 0),
        make_event("pao2", 7, 90),
    ]
    provenance_df = sofa_provenance(
        spark, hospital.write(tmp_path, chartevents=events)
    ).drop("subject_id")
    assert_rows(
        provenance_df.where(
            "basis <> 'missing' OR reading_count > 0 OR age_hours IS NOT NULL"
        ),
        [
            (at(3), "respiratory", 3, "carried", 3, 3),
            (at(7), "respiratory", 0, "measured", 0, 1),
        ],
    )


def test_rank_correlation_averages_ties_and_is_null_for_constant_setting(
    spark, tmp_path
):
    varying_item, constant_item = VENTILATOR_ITEMS[:2]
    readings = [
        (varying_item, 20, 5),
        (varying_item, 25, 6),
        (varying_item, 25, 10),
        (varying_item, 26, 9),
    ]
    readings += [(constant_item, 22, 1)]
    vent_events = [
        make_event("fio2", hour, value, itemid=item_id)
        for item_id, hour, value in readings
    ]
    pao2_readings = [(19, 21), (20, 84), (24, 42), (25, 63), (30, 21), (30.01, 21)]
    pao2_events = [
        make_event("pao2", hour, pressure) for hour, pressure in pao2_readings
    ]
    source_dir = hospital.write(
        tmp_path, chartevents=vent_events, labevents=pao2_events
    )
    actual_df = ventilator_oxygenation(spark, source_dir)
    # The setting ranks are 1.5, 1.5, 3, 4 and the oxygenation ranks are 4, 2, 3, 1.
    expected = [
        (varying_item, 4, 1, 6.5, 250, -3 / math.sqrt(4.5 * 5)),
        (constant_item, 2, 1, 1, 250, None),
    ]
    assert [
        pytest.approx(tuple(row)) for row in sorted(actual_df.collect())
    ] == expected
