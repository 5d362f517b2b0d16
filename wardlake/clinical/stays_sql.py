"""DuckDB SQL for the ICU stay-level analyses, using plain range joins."""

from wardlake.plans.readings_sql import READINGS, filter_concepts_sql, risk
from wardlake.plans.sofa_sql import HOURLY_SOFA

LABS_WITH_STAYS = """
SELECT labevent_id, l.subject_id, charttime, stay_id,
       date_diff('microsecond', intime, charttime) / 3600e6 AS hours_in_icu,
       count(stay_id) OVER (PARTITION BY labevent_id) AS matching_stays
FROM labevents l LEFT JOIN icustays s
  ON s.subject_id = l.subject_id AND intime <= charttime AND coalesce(outtime > charttime, true)
QUALIFY row_number() OVER (PARTITION BY labevent_id ORDER BY intime DESC, stay_id) = 1"""

_FEATURES = [
    name.rsplit("_", 1)
    for name in (
        "heart_rate_max",
        "sbp_min",
        "mean_bp_min",
        "spo2_min",
        "gcs_total_min",
        "pao2_min",
        "platelets_min",
        "bilirubin_max",
        "creatinine_max",
    )
]
_FEATURE_AGGREGATES = ", ".join(
    f"{agg_name}(value) FILTER (concept_name = '{concept}') AS {concept}_{agg_name}"
    for concept, agg_name in _FEATURES
)

FIRST_DAY_FEATURES = f"""
SELECT stay_id, s.subject_id, gender, anchor_age, {_FEATURE_AGGREGATES}, count(value) AS reading_count
FROM icustays s
LEFT JOIN patients p ON p.subject_id = s.subject_id
LEFT JOIN ({filter_concepts_sql(READINGS, [concept for concept, _ in _FEATURES])}) r
  ON r.subject_id = s.subject_id AND charttime >= intime AND charttime < intime + INTERVAL 24 HOUR
WHERE intime IS NOT NULL
GROUP BY ALL"""

_MORTALITY_AGGREGATES = """
count(*) AS admission_count, sum(died)::BIGINT AS deaths, avg(died) AS mortality,
avg(score) AS mean_score"""

MORTALITY_BY_RISK = f"""
WITH first_stays AS (
    SELECT * FROM icustays WHERE intime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY intime, stay_id) = 1),
rated AS (
    SELECT a.hadm_id, first_careunit, hospital_expire_flag AS died, max(sofa_score) AS score,
           {risk("max(sofa_score)")} AS score_category
    FROM admissions a
    JOIN first_stays s ON s.hadm_id = a.hadm_id
    JOIN ({HOURLY_SOFA}) h
      ON h.subject_id = s.subject_id AND time_window >= date_trunc('hour', intime)
     AND time_window < date_trunc('hour', intime) + INTERVAL 24 HOUR
    WHERE hospital_expire_flag IN (0, 1)
    GROUP BY ALL)
SELECT 'ward' AS scope, first_careunit, score_category, {_MORTALITY_AGGREGATES} FROM rated GROUP BY ALL
UNION ALL
SELECT 'all', NULL, score_category, {_MORTALITY_AGGREGATES} FROM rated GROUP BY score_category"""
