"""DuckDB reference queries for the four-hour and six-hour configurations."""

from wardlake.concepts import COMPARISON_CONCEPTS, VASOPRESSORS
from wardlake.plans.readings_sql import filter_concepts_sql, carried, select_list_sql
from wardlake.plans.silver_sql import SILVER_ROWS
from wardlake.plans.sofa_sql import standard_bands_sql

_CONCEPTS = (*COMPARISON_CONCEPTS, *VASOPRESSORS)
_FORWARD_FILLED_CONCEPTS = (
    "sbp",
    "dbp",
    "mean_bp",
    "spo2",
    "temperature",
    "resp_rate",
    "gcs_total",
    "creatinine",
    "bilirubin",
    "pao2",
    "platelets",
    "fio2",
)


def _pivot_aggregates_sql(agg_function: str, concept_names: str) -> str:
    return select_list_sql(
        concept_names.split(), agg_function + "(value) FILTER (concept_name = '{}')"
    )


FOUR_HOUR_WINDOWS = f"""
SELECT subject_id, time_window, {", ".join(_CONCEPTS)}, ventilation
FROM (
    SELECT subject_id,
           time_bucket(INTERVAL 4 HOUR, charttime, TIMESTAMP '1970-01-01 01:00:00') AS time_window,
           {_pivot_aggregates_sql("avg", "sbp dbp mean_bp spo2 temperature resp_rate sodium fio2")},
           {_pivot_aggregates_sql("min", "gcs_total gcs_verbal gcs_motor gcs_eye pao2 platelets")},
           {_pivot_aggregates_sql("max", "creatinine bilirubin vent_mode vent_status")},
           {_pivot_aggregates_sql("max", "norepinephrine epinephrine dopamine dobutamine")},
           {_pivot_aggregates_sql("sum", "urine")},
           bool_or(concept_name = 'vent_mode' OR concept_name = 'vent_status' AND value > 0)::INT
               AS ventilation
    FROM ({filter_concepts_sql(SILVER_ROWS, _CONCEPTS)})
    WHERE NOT is_outlier OR concept_name = 'sodium'
    GROUP BY ALL)"""

_ESTIMATED = f"""
SELECT * REPLACE (
    coalesce(gcs_total, gcs_eye + gcs_verbal + gcs_motor) AS gcs_total,
    coalesce(pao2, cbrt(b + a) - cbrt(b - a)) AS pao2)
FROM (SELECT *, if(spo2 > 0 AND spo2 < 100, 11700 / (1 / (spo2 / 100) - 1), NULL) AS a,
             sqrt(125000 + a * a) AS b
      FROM ({FOUR_HOUR_WINDOWS}))"""

FILLED_FOUR_HOUR_WINDOWS = f"""
SELECT subject_id, time_window, coalesce(sbp, 120) AS sbp, coalesce(dbp, 70) AS dbp,
       coalesce(mean_bp, 85) AS mean_bp, coalesce(spo2, 96) AS spo2,
       coalesce(temperature, 37) AS temperature, coalesce(resp_rate, 16) AS resp_rate,
       coalesce(gcs_total, 15) AS gcs_total, coalesce(creatinine, 1) AS creatinine,
       coalesce(bilirubin, 0.8) AS bilirubin, coalesce(pao2, 90) AS pao2,
       coalesce(platelets, 200) AS platelets, coalesce(fio2, 0.21) AS fio2,
       {select_list_sql(["urine", *VASOPRESSORS], "coalesce({}, 0)")}, ventilation
FROM ({carried(_ESTIMATED, _FORWARD_FILLED_CONCEPTS)})"""

FOUR_HOURLY_SOFA = f"""
WITH windows AS ({FILLED_FOUR_HOUR_WINDOWS})
SELECT *, {standard_bands_sql("mean_bp")}
FROM (
    SELECT subject_id, time_window, mean_bp, platelets, gcs_total, bilirubin, creatinine,
           ventilation, pao2 / nullif(fio2, 0) AS pf_ratio,
           (SELECT sum(urine) FROM windows o
            WHERE o.subject_id = w.subject_id AND o.time_window <= w.time_window
              AND o.time_window > w.time_window - INTERVAL 24 HOUR) AS urine_24h,
           date_diff('hour', min(time_window) OVER (PARTITION BY subject_id), time_window)
               AS los_hours
    FROM windows w)"""

_SIX_HOUR_WINDOWS = f"""
SELECT subject_id,
       time_bucket(INTERVAL 6 HOUR, charttime, TIMESTAMP '1970-01-01 02:00:00') AS time_window,
       {_pivot_aggregates_sql("max", "heart_rate creatinine")}, {_pivot_aggregates_sql("min", "mean_bp gcs_total")},
       {_pivot_aggregates_sql("avg", "spo2")}, {_pivot_aggregates_sql("sum", "urine norepinephrine")}
FROM ({SILVER_ROWS})
JOIN (VALUES ('heart_rate', 20, 250), ('mean_bp', 50, 160), ('spo2', 70, 100), ('gcs_total', 3, 15),
             ('creatinine', 0.1, 25), ('urine', 0, 2000), ('norepinephrine', NULL, NULL)
     ) ranges (concept_name, low, high) USING (concept_name)
WHERE low IS NULL OR value BETWEEN low AND high
GROUP BY ALL"""

SIX_HOURLY_OVERVIEW = f"""
SELECT subject_id, time_window, coalesce(heart_rate, 80) AS heart_rate,
       coalesce(mean_bp, 90) AS mean_bp, spo2, coalesce(gcs_total, 15) AS gcs_total, creatinine,
       {select_list_sql(["urine", "norepinephrine"], "coalesce({}, 0)")}
FROM ({carried(_SIX_HOUR_WINDOWS, ["heart_rate", "mean_bp", "creatinine"])})"""
