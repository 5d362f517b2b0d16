import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_rows, values
from wardlake.concepts import ALIASES
from wardlake.operators.formulas import Formula, apply_formulas
from wardlake.operators.frames import create_local_df
from wardlake.operators.report import RunReport, UnusableSetting
from wardlake.operators.scores import (
    Component,
    Score,
    add_scores,
    audit_scores,
    resolve_input_column,
)
from wardlake.plans import sofa
from wardlake.plans.presets import STRICT_CNS, STRICT_LIVER
from wardlake.plans.scoring import score_foreign_table


def make_single_column_df(spark, col_name, inputs):
    return create_local_df(spark, [(value,) for value in inputs], f"{col_name} double")


def test_formulas_can_be_chained_and_overwrite_columns(spark):
    formulas = [
        Formula("k", "0.5"),
        Formula("y", "`a.b` / k", ("a.b", "k")),
        Formula("a.b", "y + 1"),
    ]
    assert_rows(
        apply_formulas(make_single_column_df(spark, "`a.b`", [2]), formulas),
        [(5, 0.5, 4)],
    )


def test_division_by_zero_returns_null_without_disabling_ansi_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", None)
    result_df = apply_formulas(spark.range(2), [Formula("ratio", "4 / id", ("id",))])
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert_rows(result_df, [(0, None), (1, 4)])


def test_string_operands_are_cast_to_numbers(spark):
    df = create_local_df(spark, [(" 2 ",), ("12d",)], "x string")
    assert_rows(
        apply_formulas(df, [Formula("y", "x * 2", ("x",))]), [(2, 4), (None, None)]
    )


@pytest.mark.parametrize(
    "formula",
    [Formula("y", "1", ("absent",)), Formula("y", "absent + 1"), Formula("y", "$id +")],
)
def test_invalid_formula_is_reported_or_raises_in_strict_mode(spark, formula):
    report = RunReport()
    assert apply_formulas(spark.range(1), [formula], report).columns == ["id"]
    assert list(report.skipped) == ["y"]
    with pytest.raises(UnusableSetting):
        apply_formulas(spark.range(1), [formula], RunReport(strict=True))


@pytest.mark.parametrize(
    ("component", "expected"),
    [(STRICT_LIVER, [0, 1, 3, 4, 0, 0]), (sofa.LIVER, [1, 1, 4, 4, 0, 0])],
)
def test_strict_and_inclusive_bands_differ_at_threshold(spark, component, expected):
    df = make_single_column_df(spark, "bilirubin", [1.2, 1.3, 12, 12.1, None, math.nan])
    assert values(add_scores(df, [Score("s", (component,))]), "s_liver") == expected


def test_cap_limits_total_and_preserves_null(spark):
    score = Score("s", (replace(STRICT_CNS, scores=(0, 10, 20, 30, 40)),))
    scored_df = add_scores(
        make_single_column_df(spark, "gcs_total", [2, 3, 15, None]), [score]
    )
    assert_rows(scored_df, [(2, None, None), (3, 40, 24), (15, 0, 0), (None, 0, 0)])


@pytest.mark.parametrize(
    ("inputs", "expected", "reported"),
    [
        ([2, 16], [(None, 0), (None, 0)], ([], ["s_cns"])),
        ([None, None], [(0,), (0,)], (["s_cns"], [])),
        ([2, None], [(None, None), (0, 0)], ([], [])),
    ],
)
def test_ignore_empty_excludes_all_null_component(spark, inputs, expected, reported):
    score = Score("s", (STRICT_CNS,), ignore_empty=True)
    report = RunReport()
    scored_df = add_scores(
        make_single_column_df(spark, "gcs_total", inputs), [score], report
    )
    assert_rows(scored_df.drop("gcs_total"), expected)
    assert (list(report.skipped), report.left_out) == reported


def test_strict_mode_rejects_substring_column_match(spark):
    score = Score("s", (Component("pressor", "epinephrine", (0,), (0, 1)),))
    with pytest.raises(UnusableSetting, match="no column for 'epinephrine'"):
        add_scores(
            make_single_column_df(spark, "norepinephrine", [1]),
            [score],
            RunReport(strict=True),
        )


def test_audit_flags_inputs_and_reports_five_high_totals(spark):
    components = (replace(STRICT_CNS, scores=(0, 4, 8, 12, 16)), sofa.RENAL, sofa.LIVER)
    scores = [Score("s", components)]
    report = RunReport()
    df = make_single_column_df(spark, "gcs_total", [2, 15, *[3] * 7]).withColumn(
        "creatinine", F.lit(1)
    )
    audit_scores(add_scores(df, scores, report), scores, report)
    assert report.checks == [
        ("cns", 9, 2, 15, 1, "warning"),
        ("renal", 9, 1, 1, 0, "ok"),
        ("liver", 0, None, None, 0, "skipped"),
        ("s", 8, 0, 16, 7, "warning"),
    ]
    assert [row.s for row in report.high_totals["s"]] == [16] * 5


@pytest.mark.parametrize(
    ("parameter", "columns", "expected"),
    [
        ("Platelets", ["Platelets (manual)", "Platelets"], "Platelets"),
        ("Platelets", ["Thrombocytes", "Platelets b", "Platelets a"], "Platelets b"),
        ("Platelets", ["platelets", "Thrombocytes"], "Thrombocytes"),
        (300, ["3007194", "300"], "300"),
        ("300", ["3007194"], None),
        ("PaO2_FiO2_ratio", ["PaO2"], None),
    ],
)
def test_input_column_resolves_by_exact_name_then_substring_then_alias(
    parameter, columns, expected
):
    assert resolve_input_column(parameter, columns, ALIASES) == expected


def test_report_records_input_column_for_each_component(spark):
    df = create_local_df(
        spark, [(1, 8, 40)], "subject_id int, `3007194` int, Thrombocytes double"
    )
    report = RunReport()
    assert_rows(score_foreign_table(df, report=report), [(1, 3, 3, 6)])
    assert report.used == {"cns": "3007194", "coagulation": "Thrombocytes"}
    assert set(report.skipped) == {"respiratory", "liver", "renal"}


def test_score_is_zero_when_all_components_are_skipped(spark):
    score = Score("s", (Component("short", "id", (1, 2), (0, 1)),))
    report = RunReport()
    assert_rows(add_scores(spark.range(1), [score], report), [(0, 0)])
    assert report.skipped == {"s_short": "has 2 scores but needs 3"}
