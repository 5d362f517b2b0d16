"""DuckDB SQL that reproduces the effective behavior of the four legacy configurations."""

from wardlake.concepts import ALL_CONCEPTS, BEDSIDE_CONCEPTS, COMPARISON_CONCEPTS
from wardlake.plans.readings_sql import (
    CALENDAR_DAY,
    carried,
    select_list_sql,
    points,
    resampled,
)
from wardlake.plans.silver_sql import CLEAN_SILVER_ROWS, SILVER_ROWS

GCS_OUT_OF_RANGE = "round(gcs_total, 9) NOT BETWEEN 3 AND 15"
CNS_POINTS = f"if({GCS_OUT_OF_RANGE}, NULL, {points('gcs_total', '<', 14, 12, 9, 5)})"
COAGULATION_POINTS = points("platelets", "<", 150, 100, 50, 20)
LIVER_POINTS = points("bilirubin", ">", 1.2, 2, 6, 12)
RENAL_POINTS = points("creatinine", ">", 1.2, 2, 3.5, 5)

DEFAULT_GOLD = f"""
SELECT *, {points("mean_bp", "<", 70, 65)} AS sofa_score_cardiovascular,
       {COAGULATION_POINTS} AS sofa_score_coagulation, {LIVER_POINTS} AS sofa_score_liver,
       {RENAL_POINTS} AS sofa_score_renal,
       {points("gcs_total", "<", 15, 13, 10, 6)} AS sofa_score_neurological,
       sofa_score_cardiovascular + sofa_score_coagulation + sofa_score_liver + sofa_score_renal
           + sofa_score_neurological AS sofa_score
FROM ({carried(resampled(SILVER_ROWS, ALL_CONCEPTS), ALL_CONCEPTS)})"""

HOURLY_LOCF_GOLD = f"""
SELECT *, pao2 / 0.21 AS pf_ratio, (sbp + 2 * dbp) / 3 AS map_calc,
       {points("pf_ratio", "<", 400, 300, 200, 100)} AS sofa_score_respiratory,
       {COAGULATION_POINTS} AS sofa_score_coagulation, {LIVER_POINTS} AS sofa_score_liver,
       {RENAL_POINTS} AS sofa_score_renal, {CNS_POINTS} AS sofa_score_cns,
       sofa_score_respiratory + sofa_score_coagulation + sofa_score_liver + sofa_score_renal
           + sofa_score_cns AS sofa_score
FROM ({carried(resampled(CLEAN_SILVER_ROWS, COMPARISON_CONCEPTS), COMPARISON_CONCEPTS)})"""

_STAY_KEY = "subject_id, hadm_id, stay_id"
_ROWS_WITH_STAY = f"{CLEAN_SILVER_ROWS} AND hadm_id IS NOT NULL AND stay_id IS NOT NULL"
_STAY_MEDIAN = "coalesce({0}, median({0}) OVER (PARTITION BY " + _STAY_KEY + "))"

DAILY_MEDIAN_GOLD = f"""
SELECT *, (sbp + 2 * dbp) / 3 AS map_calc, {CNS_POINTS} AS sofa_score_cns,
       sofa_score_cns AS sofa_score
FROM (SELECT * REPLACE ({select_list_sql(BEDSIDE_CONCEPTS, _STAY_MEDIAN)})
      FROM ({resampled(_ROWS_WITH_STAY, BEDSIDE_CONCEPTS, "median", CALENDAR_DAY, _STAY_KEY)}))"""

DAILY_LAST_GOLD = f"""
SELECT *, pao2 / 0.21 AS pf_ratio,
       if(round(pf_ratio, 9) < 400, 0, 4) AS sofa_score_respiratory,
       if(round(mean_bp, 9) < 70, 0, 1) AS sofa_score_cardiovascular,
       if(round(platelets, 9) < 150, 0, 4) AS sofa_score_coagulation,
       if({GCS_OUT_OF_RANGE}, NULL, if(round(gcs_total, 9) < 14, 0, 4)) AS sofa_score_cns,
       if(round(bilirubin, 9) > 1.2, 0, 4) AS sofa_score_liver,
       if(round(creatinine, 9) > 1.2, 0, 4) AS sofa_score_renal,
       sofa_score_respiratory + sofa_score_cardiovascular + sofa_score_coagulation
           + sofa_score_cns + sofa_score_liver + sofa_score_renal AS sofa_score
FROM ({carried(resampled(CLEAN_SILVER_ROWS, COMPARISON_CONCEPTS, window=CALENDAR_DAY), COMPARISON_CONCEPTS)})"""

_TWO_HOURS = "time_bucket(INTERVAL 2 HOUR, charttime, TIMESTAMP '1970-01-01')"
_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value,
           count(*) FILTER (round(x, 9) {flag_condition}) AS n_flagged
    FROM (SELECT {value_expr}::DOUBLE AS x FROM gold)"""
    for check_name, value_expr, flag_condition in [
        ("respiratory", "pf_ratio", "> 1000"),
        ("coagulation", "platelets", "> 1000"),
        ("liver", "bilirubin", "> 50"),
        ("renal", "creatinine", "> 20"),
        ("cns", "gcs_total", "NOT BETWEEN 3 AND 15"),
        ("cardiovascular", "map_calc", "> 200"),
        ("metabolic", "NULL", "> 0"),
        ("sofa_score", "total", "> 15"),
    ]
)

TWO_HOURLY_GOLD_CHECKS = f"""
WITH gold AS (
    SELECT *, pao2 / 0.21 AS pf_ratio, (sbp + 2 * dbp) / 3 AS map_calc,
           {points("pf_ratio", "<", 400, 300, 200, 100)} + {points("map_calc", "<", 70, 65)}
               + {COAGULATION_POINTS} + {LIVER_POINTS} + {RENAL_POINTS} + {CNS_POINTS} AS total
    FROM ({carried(resampled(SILVER_ROWS, COMPARISON_CONCEPTS, window=_TWO_HOURS), COMPARISON_CONCEPTS)}))
SELECT *, if(n_values = 0, 'skipped', if(n_flagged > 0, 'warning', 'ok')) AS status
FROM ({_CHECKS})"""
